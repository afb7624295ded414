-- Lines containing each token at least once.
WITH tok AS (
    SELECT line_id,
           list_filter(list_transform(string_split(line, ' '),
                                      lambda x: lower(regexp_replace(x, '[^A-Za-z0-9_]', '', 'g'))),
                       lambda x: x <> '') AS tokens
    FROM corpus_lines
)
SELECT w AS word, count(DISTINCT line_id)::BIGINT AS n
FROM (SELECT line_id, unnest(tokens) AS w FROM tok) GROUP BY w
