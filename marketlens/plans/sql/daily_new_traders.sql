-- Per platform and day: active, new and returning wallets and the running count of wallets.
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
, firsts AS (SELECT platform, wallet, min(day) AS first_day FROM legs GROUP BY 1, 2),
wd AS (SELECT DISTINCT platform, day, wallet FROM legs),
daily AS (
  SELECT wd.platform, wd.day, count(*) AS active, count(*) FILTER (WHERE wd.day = f.first_day) AS new
  FROM wd JOIN firsts f USING (platform, wallet) GROUP BY 1, 2
)
SELECT platform, day, CAST(active AS BIGINT) AS active, CAST(new AS BIGINT) AS new,
       CAST(active - new AS BIGINT) AS returning,
       CAST((SELECT count(*) FROM firsts f WHERE f.platform = daily.platform AND f.first_day <= daily.day) AS BIGINT)
         AS cumulative
FROM daily
