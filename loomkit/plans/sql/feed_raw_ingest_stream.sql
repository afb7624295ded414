-- Raw feed lines with their UTC receive date.
SELECT msg_id, feed, received_at, value, CAST(timezone('UTC', received_at) AS DATE) AS received_date
FROM trade_messages
