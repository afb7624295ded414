-- Total UTF-16 length of all lines: code points plus one more for each character above U+FFFF,
-- one trailing carriage return excluded. No row for an empty corpus.
SELECT 'Characters' AS key, sum(length(l) + length(regexp_replace(l, '[\x{0}-\x{FFFF}]', '', 'g')))::BIGINT AS n
FROM (SELECT regexp_replace(line, '\r$', '') AS l FROM corpus_lines)
HAVING count(*) > 0
