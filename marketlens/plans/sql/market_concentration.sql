-- How far a few conditions make up each platform's notional of a day.
WITH fill AS (
  SELECT DISTINCT f.evt_tx_hash, f.evt_index, f.evt_block_number, f.evt_block_time, f.evt_block_time::DATE AS day, e.platform, maker, taker,
         makerAssetId = '0' AS maker_pays, CASE WHEN makerAssetId = '0' THEN takerAssetId ELSE makerAssetId END AS token_id,
         CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END::DOUBLE / 1e18 AS notional
  FROM order_fills f
  JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL) e USING (contract_address)
  WHERE '0' IN (makerAssetId, takerAssetId)
), slot AS (
  SELECT c.platform, unnest([token0, token1]) AS token_id, lower(hex(conditionId)) AS condition_hex, evt_block_number AS since
  FROM token_registrations r JOIN platform_contracts c ON c.contract_address = r.contract_address AND c.role = 'exchange'
), placed AS (
  SELECT f.*, s.condition_hex FROM fill f JOIN slot s USING (platform, token_id)
  WHERE token_id <> '0' AND since <= f.evt_block_number
  QUALIFY row_number() OVER (PARTITION BY f.evt_tx_hash, f.evt_index ORDER BY since DESC, s.condition_hex DESC) = 1
), daily AS (
  SELECT platform, day, condition_hex, sum(notional) AS notional FROM placed GROUP BY ALL
)
SELECT platform, day, count(*) AS conditions, sum(notional ** 2) / sum(notional) ** 2 AS hhi, max(notional) / sum(notional) AS top_share
FROM daily GROUP BY ALL HAVING sum(notional) > 0
