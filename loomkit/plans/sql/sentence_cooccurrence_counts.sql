-- Word pairs per sentence: the lines of a work joined by spaces, cut after '.', '!' or '?'.
WITH works AS (
    SELECT work, string_agg(line, ' ' ORDER BY line_no) AS body FROM corpus_lines GROUP BY work
),
sentences AS (
    SELECT work, unnest(regexp_extract_all(body, '[^.!?]*[.!?]|[^.!?]+')) AS s,
           generate_subscripts(regexp_extract_all(body, '[^.!?]*[.!?]|[^.!?]+'), 1) AS sid
    FROM works
),
tok AS (
    SELECT work, sid,
           list_filter(list_transform(string_split(s, ' '),
                                      lambda x: lower(regexp_replace(x, '[^A-Za-z0-9_]', '', 'g'))),
                       lambda x: x <> '') AS tokens
    FROM sentences
),
pos AS (SELECT work, sid, unnest(tokens) AS w, generate_subscripts(tokens, 1) AS i FROM tok),
firsts AS (SELECT work, sid, w, min(i) AS p, count(*) AS c FROM pos GROUP BY work, sid, w),
pairs AS (
    SELECT a.w AS w1, b.w AS w2 FROM firsts a
    JOIN firsts b ON a.work = b.work AND a.sid = b.sid AND a.p < b.p
    UNION ALL
    SELECT w, w FROM firsts WHERE c >= 2
)
SELECT w1, w2, count(*)::BIGINT AS n FROM pairs GROUP BY w1, w2
