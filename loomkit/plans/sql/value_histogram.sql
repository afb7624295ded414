-- Occurrences of each exact product value; the NULL row counts 0.
WITH typed AS (
    SELECT entry_id, name, type_1, type_2, total_points,
           CASE WHEN regexp_matches(against_water, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(against_water, ' \t\n\r') AS FLOAT) END AS against_water,
           CASE WHEN regexp_matches(against_ground, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(against_ground, ' \t\n\r') AS FLOAT) END AS against_ground
    FROM creatures
),
prod AS (SELECT *, against_water * against_ground AS against_water_ground FROM typed)
SELECT against_water_ground, count(against_water_ground)::BIGINT AS n FROM prod GROUP BY against_water_ground
