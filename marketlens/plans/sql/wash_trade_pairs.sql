-- Pairs of wallets that bought the same token from each other.
WITH fill AS (
  SELECT DISTINCT f.evt_tx_hash, f.evt_index, f.evt_block_number, f.evt_block_time, f.evt_block_time::DATE AS day, e.platform, maker, taker,
         makerAssetId = '0' AS maker_pays, CASE WHEN makerAssetId = '0' THEN takerAssetId ELSE makerAssetId END AS token_id,
         CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END::DOUBLE / 1e18 AS notional
  FROM order_fills f
  JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL) e USING (contract_address)
  WHERE '0' IN (makerAssetId, takerAssetId)
), trade AS (
  SELECT *, least(maker, taker) AS wallet_a, greatest(maker, taker) AS wallet_b,
         CASE WHEN maker_pays THEN maker ELSE taker END AS buyer
  FROM fill WHERE token_id <> '0' AND maker <> taker AND notional IS NOT NULL
)
SELECT platform, token_id, wallet_a, wallet_b, count(*) AS fills, sum(notional) AS notional,
       min(evt_block_time) AS first_at, max(evt_block_time) AS last_at
FROM trade GROUP BY ALL HAVING count(DISTINCT buyer) = 2
