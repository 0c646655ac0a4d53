-- Of the wallets that began on a platform in a week, how many traded in each later week.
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
), active AS (
  SELECT DISTINCT platform, wallet, date_trunc('week', day)::DATE AS week FROM side
), began AS (
  SELECT platform, wallet, min(week) AS cohort_week FROM active GROUP BY ALL
), grid AS (
  SELECT platform, cohort_week, cohort_size, unnest(generate_series(0, (last_week - cohort_week) // 7)) AS week_offset
  FROM (SELECT platform, cohort_week, count(*) AS cohort_size FROM began GROUP BY ALL)
  JOIN (SELECT platform, max(week) AS last_week FROM active GROUP BY ALL) USING (platform)
)
SELECT g.platform, g.cohort_week, g.week_offset, g.cohort_size, count(a.wallet) AS retained, count(a.wallet) / any_value(g.cohort_size) AS rate
FROM grid g JOIN began b USING (platform, cohort_week)
LEFT JOIN active a ON a.platform = b.platform AND a.wallet = b.wallet AND a.week = g.cohort_week + 7 * g.week_offset::INT
GROUP BY ALL
