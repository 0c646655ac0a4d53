-- Notional, traders and fills of the seven days up to each calendar day.
WITH fill AS (
  SELECT DISTINCT f.evt_tx_hash, f.evt_index, f.evt_block_number, f.evt_block_time, f.evt_block_time::DATE AS day, e.platform, maker, taker,
         makerAssetId = '0' AS maker_pays, CASE WHEN makerAssetId = '0' THEN takerAssetId ELSE makerAssetId END AS token_id,
         CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END::DOUBLE / 1e18 AS notional
  FROM order_fills f
  JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL) e USING (contract_address)
  WHERE '0' IN (makerAssetId, takerAssetId)
), calendar AS (
  SELECT platform, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM fill WHERE notional IS NOT NULL GROUP BY platform
), recent AS (
  SELECT c.platform, c.day, f.notional, f.maker, f.taker
  FROM calendar c LEFT JOIN fill f ON f.platform = c.platform AND f.day BETWEEN c.day - 6 AND c.day AND f.notional IS NOT NULL
), traders AS (
  SELECT platform, day, count(DISTINCT wallet) AS n
  FROM (SELECT platform, day, maker AS wallet FROM recent UNION ALL SELECT platform, day, taker FROM recent) GROUP BY ALL
)
SELECT platform, day, coalesce(sum(notional), 0) AS notional_7d, any_value(n) AS traders_7d, count(notional) AS fills_7d
FROM recent JOIN traders USING (platform, day) GROUP BY ALL
