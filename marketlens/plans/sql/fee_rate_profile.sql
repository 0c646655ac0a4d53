-- Per platform and Monday week: fills, missing and zero fees, fee total, notional and fee rate.
WITH fills AS (
  SELECT DISTINCT f.*, c.platform FROM order_fills f
  JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL) c
    ON c.contract_address = f.contract_address
), counted AS (
  SELECT platform, CAST(evt_block_time AS DATE) AS day, evt_block_time, evt_tx_hash, evt_index, maker, taker,
         CASE WHEN makerAssetId = '0' THEN takerAssetId ELSE makerAssetId END AS token_id,
         TRY_CAST(CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END AS DOUBLE) / 1e18 AS notional,
         fee
  FROM fills WHERE (makerAssetId = '0' OR takerAssetId = '0')
), legs AS (
  SELECT platform, day, notional, maker AS wallet, true AS is_maker FROM counted
  UNION ALL
  SELECT platform, day, notional, taker, false FROM counted WHERE taker <> maker
)
, weekly AS (
  SELECT platform, CAST(date_trunc('week', day) AS DATE) AS week, CAST(count(*) AS BIGINT) AS fills,
         CAST(count(*) FILTER (WHERE fee IS NULL) AS BIGINT) AS null_fee,
         CAST(count(*) FILTER (WHERE TRY_CAST(fee AS DOUBLE) / 1e18 = 0) AS BIGINT) AS zero_fee,
         sum(TRY_CAST(fee AS DOUBLE) / 1e18) AS fees,
         sum(notional) FILTER (WHERE fee IS NOT NULL) AS notional
  FROM counted GROUP BY 1, 2
)
SELECT *, CASE WHEN notional <> 0 THEN fees / notional END AS rate FROM weekly
