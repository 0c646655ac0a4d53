-- The busiest maker of each platform and day, by notional.
WITH fill AS (
  SELECT DISTINCT f.evt_tx_hash, f.evt_index, f.evt_block_number, f.evt_block_time, f.evt_block_time::DATE AS day, e.platform, maker, taker,
         makerAssetId = '0' AS maker_pays, CASE WHEN makerAssetId = '0' THEN takerAssetId ELSE makerAssetId END AS token_id,
         CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END::DOUBLE / 1e18 AS notional
  FROM order_fills f
  JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL) e USING (contract_address)
  WHERE '0' IN (makerAssetId, takerAssetId)
), maker AS (
  SELECT platform, day, maker, sum(notional) AS notional FROM fill WHERE notional IS NOT NULL GROUP BY ALL
)
SELECT platform, day, count(*) AS makers, first(maker ORDER BY notional DESC, maker) AS top_maker, max(notional) AS top_notional,
       CASE WHEN sum(notional) <> 0 THEN max(notional) / sum(notional) END AS top_share
FROM maker GROUP BY ALL
