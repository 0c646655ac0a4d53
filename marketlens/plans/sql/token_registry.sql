-- Each registration's two tokens with their condition and the platform of the exchange.
WITH slot AS (
  SELECT contract_address, token0 AS token, 0 AS outcome, conditionId, evt_block_number, evt_block_time FROM token_registrations
  UNION SELECT contract_address, token1, 1, conditionId, evt_block_number, evt_block_time FROM token_registrations
)
SELECT DISTINCT platform, contract_address, CASE WHEN token <> '' THEN coalesce(nullif(ltrim(token, '0'), ''), '0') ELSE token END AS token_id,
       lower(hex(conditionId)) AS condition_hex, outcome, evt_block_number, evt_block_time
FROM slot LEFT JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL)
USING (contract_address)
