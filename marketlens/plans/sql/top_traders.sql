-- The hundred wallets with the most notional on each platform.
WITH fill AS (
  SELECT DISTINCT f.evt_tx_hash, f.evt_index, f.evt_block_number, f.evt_block_time, f.evt_block_time::DATE AS day, e.platform, maker, taker,
         makerAssetId = '0' AS maker_pays, CASE WHEN makerAssetId = '0' THEN takerAssetId ELSE makerAssetId END AS token_id,
         CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END::DOUBLE / 1e18 AS notional
  FROM order_fills f
  JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL) e USING (contract_address)
  WHERE '0' IN (makerAssetId, takerAssetId)
), side AS (
  SELECT platform, day, maker AS wallet, notional, 1 AS is_maker FROM fill WHERE notional IS NOT NULL
  UNION ALL
  SELECT platform, day, taker, notional, 0 FROM fill WHERE notional IS NOT NULL AND taker <> maker
)
SELECT platform, row_number() OVER (PARTITION BY platform ORDER BY sum(notional) DESC, wallet) AS rank, wallet,
       sum(notional) AS notional, count(*) AS fills, avg(is_maker) AS maker_share
FROM side GROUP BY platform, wallet QUALIFY rank <= 100
