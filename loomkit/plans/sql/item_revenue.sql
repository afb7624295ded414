-- Sum of history prices of Greatswords of any material.
WITH parsed AS (
    SELECT msg_id, feed, received_at, value,
           regexp_extract(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)', 1) AS material,
           regexp_extract(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)', 2) AS item,
           TRY_CAST(NULLIF(regexp_extract(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)', 3), '') AS INTEGER) AS price
    FROM trade_messages
),
history AS (SELECT * FROM parsed WHERE received_at < TIMESTAMPTZ '2027-02-15 00:00:00+00')
SELECT sum(price)::BIGINT AS revenue FROM history WHERE item = 'Greatsword'
