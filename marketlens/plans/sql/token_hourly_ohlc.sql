-- Hourly open, high, low and close per outcome token.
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
, p AS (SELECT *, collateral / shares AS price, date_trunc('hour', evt_block_time) AS hour FROM priced WHERE shares <> 0)
SELECT platform, token_id, hour,
       arg_min(price, (evt_block_number, evt_index, evt_tx_hash)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (evt_block_number, evt_index, evt_tx_hash)) AS close, sum(shares) AS shares
FROM p GROUP BY 1, 2, 3
