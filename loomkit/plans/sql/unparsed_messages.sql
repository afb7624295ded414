-- Feed lines that do not match the anchored sale pattern.
SELECT msg_id, feed, received_at, value FROM trade_messages WHERE NOT regexp_matches(value, '^([A-Z].+) ([A-Z].+) was sold for (\d+)')
