-- Lines emitting each ordered word pair.
WITH tok AS (
    SELECT line_id,
           list_filter(list_transform(string_split(line, ' '),
                                      lambda x: lower(regexp_replace(x, '[^A-Za-z0-9_]', '', 'g'))),
                       lambda x: x <> '') AS tokens
    FROM corpus_lines
),
pos AS (SELECT line_id, unnest(tokens) AS w, generate_subscripts(tokens, 1) AS i FROM tok),
firsts AS (SELECT line_id, w, min(i) AS p, count(*) AS c FROM pos GROUP BY line_id, w),
pairs AS (
    SELECT a.line_id, a.w AS w1, b.w AS w2
    FROM firsts a JOIN firsts b ON a.line_id = b.line_id AND a.p < b.p
    UNION ALL
    SELECT line_id, w, w FROM firsts WHERE c >= 2
)
SELECT w1, w2, count(*)::BIGINT AS n FROM pairs GROUP BY w1, w2
