-- Price count, extremes, mean and sample stddev per material and item, priced rows only.
WITH parsed AS (
    SELECT msg_id, feed, received_at, value,
           regexp_extract(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)', 1) AS material,
           regexp_extract(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)', 2) AS item,
           TRY_CAST(NULLIF(regexp_extract(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)', 3), '') AS INTEGER) AS price
    FROM trade_messages
),
history AS (SELECT * FROM parsed WHERE received_at < TIMESTAMPTZ '2027-02-15 00:00:00+00')
SELECT material, item, count(*)::BIGINT AS n, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, stddev_samp(price) AS stddev_price
FROM parsed WHERE price IS NOT NULL GROUP BY material, item
