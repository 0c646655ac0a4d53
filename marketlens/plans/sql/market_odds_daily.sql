-- Probability implied by a condition's last fill up to the end of each day, and the fills of that day.
WITH exchange AS (
  SELECT DISTINCT contract_address, platform FROM platform_contracts WHERE role = 'exchange'
), slot AS (
  SELECT e.platform, token0 AS token, 0 AS outcome, lower(hex(conditionId)) AS condition_hex, evt_block_number AS block, evt_index, evt_tx_hash
  FROM token_registrations JOIN exchange e USING (contract_address)
  UNION ALL
  SELECT e.platform, token1, 1, lower(hex(conditionId)), evt_block_number, evt_index, evt_tx_hash
  FROM token_registrations JOIN exchange e USING (contract_address)
), trade AS (
  SELECT DISTINCT f.evt_tx_hash, f.evt_index, f.evt_block_number, f.evt_block_time::DATE AS day, x.platform,
         CASE WHEN makerAssetId = '0' THEN takerAssetId ELSE makerAssetId END AS token,
         CASE WHEN makerAssetId = '0' THEN makerAmountFilled::DOUBLE / takerAmountFilled::DOUBLE
              ELSE takerAmountFilled::DOUBLE / makerAmountFilled::DOUBLE END AS price
  FROM order_fills f
  JOIN (SELECT contract_address, min(platform) AS platform FROM exchange GROUP BY ALL) x USING (contract_address)
  WHERE (makerAssetId = '0') <> (takerAssetId = '0')
    AND CASE WHEN makerAssetId = '0' THEN takerAmountFilled ELSE makerAmountFilled END::DOUBLE > 0
), placed AS (
  SELECT t.*, s.condition_hex, CASE s.outcome WHEN 0 THEN price ELSE 1 - price END AS probability
  FROM trade t JOIN slot s ON s.platform = t.platform AND s.token = t.token AND s.block <= t.evt_block_number
  QUALIFY row_number() OVER (PARTITION BY t.evt_tx_hash, t.evt_index
                             ORDER BY s.block DESC, s.condition_hex DESC, s.evt_index DESC, s.evt_tx_hash DESC, s.outcome) = 1
), span AS (
  SELECT platform, condition_hex, min(day) AS first_day FROM placed GROUP BY ALL
), calendar AS (
  SELECT platform, condition_hex, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
  FROM span JOIN (SELECT platform, max(day) AS last_day FROM placed GROUP BY ALL) USING (platform)
)
SELECT c.platform, c.condition_hex, c.day,
       last(p.probability ORDER BY p.evt_block_number, p.evt_index, p.evt_tx_hash) AS probability,
       count(*) FILTER (p.day = c.day) AS fills
FROM calendar c JOIN placed p ON p.platform = c.platform AND p.condition_hex = c.condition_hex AND p.day <= c.day
GROUP BY ALL
