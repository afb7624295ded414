-- Within type_1 = 'Water': each second type with its non-null count (the NULL group counts 0).
SELECT type_2, count(type_2)::BIGINT AS n FROM creatures WHERE type_1 = 'Water' GROUP BY type_2
