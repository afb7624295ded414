-- Alerts of the live stream checked against the frozen history baseline.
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
),
listings AS (
    SELECT msg_id, regexp_extract(value, '([A-Z].+) was sold for (\d+)', 1) AS item,
           TRY_CAST(NULLIF(regexp_extract(value, '([A-Z].+) was sold for (\d+)', 2), '') AS INTEGER) AS price
    FROM trade_messages WHERE received_at >= TIMESTAMPTZ '2027-02-15 00:00:00+00'
),
alerts AS (
    SELECT l.msg_id, l.item, l.price, b.average, (b.average - l.price)::INTEGER AS profit,
           'Buying item ' || l.item || ' with a profit of ' || CAST(b.average - l.price AS VARCHAR) || ' gold' AS message
    FROM listings l JOIN base b ON l.item = b.item
    WHERE l.price < b.average
)
SELECT * FROM alerts
