-- Rows per Strong, Weak or Normal label.
WITH typed AS (
    SELECT entry_id, name, type_1, type_2, total_points,
           CASE WHEN regexp_matches(against_water, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(against_water, ' \t\n\r') AS FLOAT) END AS against_water,
           CASE WHEN regexp_matches(against_ground, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(against_ground, ' \t\n\r') AS FLOAT) END AS against_ground
    FROM creatures
),
prod AS (SELECT *, against_water * against_ground AS against_water_ground FROM typed)
SELECT label, count(*)::BIGINT AS n FROM (
    SELECT CASE WHEN against_water_ground > 1.0 THEN 'Strong'
                WHEN against_water_ground < 1.0 THEN 'Weak' ELSE 'Normal' END AS label
    FROM prod
) GROUP BY label
