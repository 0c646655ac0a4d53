-- Per platform and wallet: first and last trading day, active days, fills and notional.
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
SELECT platform, wallet, min(day) AS first_day, max(day) AS last_day,
       CAST(count(DISTINCT day) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS fills,
       sum(notional) AS notional
FROM legs GROUP BY platform, wallet
