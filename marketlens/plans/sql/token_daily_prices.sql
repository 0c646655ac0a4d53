-- Daily volume-weighted price per outcome token, in collateral per share.
WITH fills AS (
  SELECT DISTINCT f.*, c.platform FROM order_fills f
  JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL) c
    ON c.contract_address = f.contract_address
), priced AS (
  SELECT platform, evt_block_time, evt_block_number, evt_index, evt_tx_hash,
         CASE WHEN makerAssetId = '0' THEN takerAssetId ELSE makerAssetId END AS token_id,
         CASE WHEN makerAssetId = '0' THEN maker ELSE taker END AS buyer,
         CASE WHEN makerAssetId = '0' THEN taker ELSE maker END AS seller,
         TRY_CAST(CASE WHEN makerAssetId = '0' THEN takerAmountFilled ELSE makerAmountFilled END AS DOUBLE) / 1e18 AS shares,
         TRY_CAST(CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END AS DOUBLE) / 1e18 AS collateral
  FROM fills WHERE (makerAssetId = '0') <> (takerAssetId = '0')
)
SELECT platform, token_id, CAST(evt_block_time AS DATE) AS day, sum(collateral) / sum(shares) AS vwap,
       sum(shares) AS shares, sum(collateral) AS collateral, CAST(count(*) AS BIGINT) AS fills,
       min(collateral / shares) AS min_price, max(collateral / shares) AS max_price
FROM priced WHERE shares <> 0 GROUP BY 1, 2, 3
