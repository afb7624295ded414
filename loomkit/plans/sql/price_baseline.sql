-- Count and truncated mean price per material and item over history.
WITH parsed AS (
    SELECT msg_id, feed, received_at, value,
           regexp_extract(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)', 1) AS material,
           regexp_extract(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)', 2) AS item,
           TRY_CAST(NULLIF(regexp_extract(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)', 3), '') AS INTEGER) AS price
    FROM trade_messages
),
history AS (SELECT * FROM parsed WHERE received_at < TIMESTAMPTZ '2027-02-15 00:00:00+00'),
base AS (
    SELECT material || ' ' || item AS item, count(*)::BIGINT AS amount,
           CASE WHEN count(price) > 0 THEN (sum(price) // count(price))::INTEGER END AS average,
           avg(price) AS mean
    FROM history GROUP BY material, item
)
SELECT item, amount, average FROM base
