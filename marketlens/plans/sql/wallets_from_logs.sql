-- Wallets created by meridian's wallet factory, from the first 32-byte word of the log payload.
SELECT DISTINCT unhex(substring(hex(l.data), 25, 40)) AS wallet FROM event_logs l
JOIN platform_contracts c ON c.contract_address = l.contract_address AND c.role = 'wallet_factory'
  AND c.platform = 'meridian' AND l.topic0 = c.event_topic
