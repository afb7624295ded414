-- Lower-case word tokens of each line, split at spaces only.
WITH tok AS (
    SELECT line_id,
           list_filter(list_transform(string_split(line, ' '),
                                      lambda x: lower(regexp_replace(x, '[^A-Za-z0-9_]', '', 'g'))),
                       lambda x: x <> '') AS tokens
    FROM corpus_lines
)
SELECT line_id, tokens FROM tok
