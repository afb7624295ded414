-- The five rows with the smallest entry_id.
SELECT entry_id, name, type_1, type_2, total_points FROM creatures ORDER BY entry_id LIMIT 5
