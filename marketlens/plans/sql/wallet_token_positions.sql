-- Net shares and net collateral spent per wallet and outcome token.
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
, legs AS (
  SELECT platform, token_id, buyer AS wallet, shares, collateral, 1.0 AS sign FROM priced
  UNION ALL SELECT platform, token_id, seller, shares, collateral, -1.0 FROM priced
)
SELECT platform, wallet, token_id, sum(sign * shares) AS net_shares, sum(sign * collateral) AS net_spent,
       CAST(count(*) AS BIGINT) AS fills,
       CASE WHEN sum(shares) FILTER (WHERE sign > 0) <> 0
            THEN sum(collateral) FILTER (WHERE sign > 0) / sum(shares) FILTER (WHERE sign > 0) END AS avg_buy_price
FROM legs GROUP BY 1, 2, 3
