-- Each distinct match of th[a-z]+ over all lines with its number of matches.
SELECT matched, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, 'th[a-z]+')) AS matched FROM corpus_lines)
GROUP BY matched
