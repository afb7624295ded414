-- Whole-word, case-insensitive occurrences of the default terms.
WITH terms(key) AS (VALUES ('The'), ('Thou'), ('Zephyr')),
pieces AS (
    SELECT lower(regexp_replace(unnest(string_split_regex(line, '[ \t\n\r\f]')), '[^A-Za-z0-9_]', '', 'g')) AS low
    FROM corpus_lines
)
SELECT t.key, count(*)::BIGINT AS n FROM pieces p JOIN terms t ON p.low = lower(t.key) GROUP BY t.key
