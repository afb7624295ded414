-- Non-null second types per first type, NULL group included.
SELECT type_1, count(type_2)::BIGINT AS n FROM creatures GROUP BY type_1
