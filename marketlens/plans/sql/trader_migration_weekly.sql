-- Wallets that changed their home platform from one week to the next, with their notional in both.
WITH exchange AS (
  SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL
), fill AS (
  SELECT DISTINCT f.evt_tx_hash, f.evt_index, platform, date_trunc('week', evt_block_time)::DATE AS week, maker, taker,
         CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END::DOUBLE / 1e18 AS notional
  FROM order_fills f JOIN exchange USING (contract_address) WHERE '0' IN (makerAssetId, takerAssetId)
), side AS (
  SELECT platform, week, maker AS wallet, notional FROM fill WHERE notional IS NOT NULL
  UNION ALL SELECT platform, week, taker, notional FROM fill WHERE notional IS NOT NULL AND taker <> maker
), total AS (
  SELECT wallet, week, platform, count(*) AS n, sum(notional) AS notional FROM side GROUP BY ALL
), home AS (
  SELECT wallet, week, first(platform ORDER BY n DESC, notional DESC, platform) AS platform, sum(notional) AS notional
  FROM total GROUP BY ALL
), calendar AS (
  SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM home
), wallet AS (
  SELECT DISTINCT wallet FROM home
)
SELECT c.week, coalesce(b.platform, 'none') AS from_platform, coalesce(a.platform, 'none') AS to_platform,
       count(*) AS wallets, sum(coalesce(b.notional, 0)) AS notional_before, sum(coalesce(a.notional, 0)) AS notional_after
FROM calendar c CROSS JOIN wallet w
LEFT JOIN home a ON a.wallet = w.wallet AND a.week = c.week
LEFT JOIN home b ON b.wallet = w.wallet AND b.week = c.week - 7
WHERE a.wallet IS NOT NULL OR b.wallet IS NOT NULL
GROUP BY ALL
