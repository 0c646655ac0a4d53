-- Fills, notional, wallets and days per platform, ISO weekday and UTC hour.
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
, keyed AS (SELECT *, CAST(isodow(evt_block_time) AS INTEGER) AS weekday, CAST(hour(evt_block_time) AS INTEGER) AS hour FROM counted)
SELECT k.platform, k.weekday, k.hour, CAST(count(*) AS BIGINT) AS fills, sum(notional) AS notional,
       CAST((SELECT count(DISTINCT w) FROM (SELECT maker AS w FROM keyed x WHERE x.platform = k.platform AND x.weekday = k.weekday AND x.hour = k.hour
              UNION ALL SELECT taker FROM keyed x WHERE x.platform = k.platform AND x.weekday = k.weekday AND x.hour = k.hour)) AS BIGINT) AS wallets,
       CAST(count(DISTINCT day) AS BIGINT) AS days
FROM keyed k GROUP BY k.platform, k.weekday, k.hour
