-- HTTP responses with content headers and a Content-Type header.
WITH recs AS (
    SELECT record_id, target_uri AS url, warc_type, http_head,
           string_split_regex(http_head, '\r?\n') AS lines
    FROM crawl_records
),
heads AS (
    SELECT *,
           http_head IS NOT NULL AS has_content_headers,
           coalesce(regexp_matches(lines[1], '^HTTP/[0-9]+(\.[0-9]+)? [0-9]{3}( .*)?$')
                    OR regexp_matches(lines[1], '^[!#$%&''*+.^_`|~0-9A-Za-z-]+ \S+ HTTP/[0-9]+(\.[0-9]+)?$'), false) AS is_http,
           coalesce(list_transform(list_filter(lines[2:], lambda l: contains(l, ':')),
                    lambda l: {'k': lower(regexp_replace(split_part(l, ':', 1), '^\s+|\s+$', '', 'g')),
                               'v': regexp_replace(substr(l, instr(l, ':') + 1), '^\s+|\s+$', '', 'g')}), []) AS entries
    FROM recs
),
responses AS (
    SELECT * FROM heads
    WHERE warc_type = 'response' AND has_content_headers AND is_http
      AND list_contains(list_transform(entries, lambda e: e.k), 'content-type')
)
SELECT record_id, url FROM responses
