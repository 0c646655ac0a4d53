-- Per platform, daily and running total of fees in collateral units.
WITH fills AS (
  SELECT DISTINCT f.*, c.platform FROM order_fills f
  JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange'
), daily AS (
  SELECT platform, CAST(evt_block_time AS DATE) AS "Day",
         coalesce(sum(TRY_CAST(fee AS DOUBLE) / 1e18), 0) AS "Daily_Fee"
  FROM fills GROUP BY 1, 2
), series AS (
  SELECT *, sum("Daily_Fee") OVER (PARTITION BY platform ORDER BY "Day") AS "Cumulative_Fee" FROM daily
)
SELECT platform, "Day", "Daily_Fee", "Cumulative_Fee" FROM series
