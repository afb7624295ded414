-- Creatures of type Water and Ground, exactly.
SELECT entry_id, name FROM creatures WHERE type_1 = 'Water' AND type_2 = 'Ground'
