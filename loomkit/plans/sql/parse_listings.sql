-- Full item name and price of each feed line by the unanchored listing pattern.
SELECT msg_id, regexp_extract(value, '([A-Z].+) was sold for (\d+)', 1) AS item,
       TRY_CAST(NULLIF(regexp_extract(value, '([A-Z].+) was sold for (\d+)', 2), '') AS INTEGER) AS price
FROM trade_messages
