-- Per platform, daily and cumulative notional, volume, trades and users.
WITH fills AS (
  SELECT DISTINCT f.*, c.platform FROM order_fills f
  JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange'
), counted AS (
  SELECT platform, CAST(evt_block_time AS DATE) AS day, evt_tx_hash, maker, taker,
         TRY_CAST(CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END AS DOUBLE) / 1e18 AS amount
  FROM fills WHERE makerAssetId = '0' OR takerAssetId = '0'
), wallets AS (
  SELECT platform, day, maker AS wallet FROM counted UNION ALL SELECT platform, day, taker FROM counted
), daily AS (
  SELECT platform, day, sum(amount) AS nv, count(DISTINCT evt_tx_hash) AS nt FROM counted GROUP BY 1, 2
), users AS (
  SELECT platform, day, count(DISTINCT wallet) AS nu FROM wallets GROUP BY 1, 2
), firsts AS (
  SELECT platform, first_day AS day, count(*) AS new_users FROM (
    SELECT platform, wallet, min(day) AS first_day FROM wallets GROUP BY 1, 2) GROUP BY 1, 2
), series AS (
  SELECT d.platform, d.day AS "Day", d.nv AS "Notional_Volume",
         sum(d.nv) OVER w AS "Cumulative_Notional_Volume",
         d.nv / 2 AS "Volume", sum(d.nv / 2) OVER w AS "Cumulative_Volume",
         CAST(d.nt AS BIGINT) AS "Daily_Trades", CAST(sum(d.nt) OVER w AS BIGINT) AS "Cumulative_Trades",
         CAST(u.nu AS BIGINT) AS "Daily_Users",
         CAST(sum(coalesce(fd.new_users, 0)) OVER w AS BIGINT) AS "Cumulative_Users"
  FROM daily d JOIN users u USING (platform, day) LEFT JOIN firsts fd USING (platform, day)
  WINDOW w AS (PARTITION BY d.platform ORDER BY d.day)
)
SELECT * FROM series
