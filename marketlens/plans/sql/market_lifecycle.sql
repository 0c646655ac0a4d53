-- First and last trade, activity and best day of every condition.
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
), wallet AS (
  SELECT platform, condition_hex, count(DISTINCT wallet) AS traders
  FROM (SELECT platform, condition_hex, unnest([maker, taker]) AS wallet FROM placed) GROUP BY ALL
), best AS (
  SELECT platform, condition_hex, first(day ORDER BY total DESC NULLS LAST, day) AS peak_day
  FROM (SELECT platform, condition_hex, day, sum(notional) AS total FROM placed GROUP BY ALL) GROUP BY ALL
)
SELECT platform, condition_hex, min(evt_block_time) AS first_trade_at, max(evt_block_time) AS last_trade_at,
       count(DISTINCT day) AS active_days, count(*) AS fills, sum(notional) AS notional, any_value(traders) AS traders,
       any_value(peak_day) AS peak_day
FROM placed JOIN wallet USING (platform, condition_hex) JOIN best USING (platform, condition_hex) GROUP BY ALL
