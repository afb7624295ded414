-- Number of corpus lines, blank and repeated ones included.
SELECT count(*)::BIGINT AS n FROM corpus_lines
