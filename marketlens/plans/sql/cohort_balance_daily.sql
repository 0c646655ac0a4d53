-- One running USDX net-flow balance per cohort and day.
WITH usdx AS (
  SELECT DISTINCT t.* FROM token_transfers t
  WHERE t.contract_address = (SELECT DISTINCT contract_address FROM platform_contracts WHERE role = 'collateral')
), members AS (
  SELECT DISTINCT 'halcyon traders' AS category, w AS wallet FROM order_fills f
    JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange' AND c.platform = 'halcyon',
    LATERAL (SELECT f.maker AS w UNION ALL SELECT f.taker) x
  UNION
  SELECT DISTINCT 'quorra traders', w FROM order_fills f
    JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange' AND c.platform = 'quorra',
    LATERAL (SELECT f.maker AS w UNION ALL SELECT f.taker) x
  UNION
  SELECT DISTINCT 'meridian traders', unhex(substring(hex(l.data), 25, 40)) FROM event_logs l
    JOIN platform_contracts c ON c.contract_address = l.contract_address AND c.role = 'wallet_factory'
      AND c.platform = 'meridian' AND l.topic0 = c.event_topic
), bounds(category, min_block, since) AS (
  VALUES ('halcyon traders', 64726315, TIMESTAMP '2025-10-21'),
         ('quorra traders', 38737994, TIMESTAMP '2025-11-25'),
         ('meridian traders', 38737994, TIMESTAMP '2025-12-09')
), moves AS (
  SELECT b.category, 'in' AS direction, u.tx_hash, u.evt_index, u.block_time, u.amount_usd FROM usdx u, bounds b
  WHERE u.block_number >= b.min_block AND u.block_time >= b.since
    AND u."to" IN (SELECT wallet FROM members m WHERE m.category = b.category)
  UNION ALL
  SELECT b.category, 'out', u.tx_hash, u.evt_index, u.block_time, u.amount_usd FROM usdx u, bounds b
  WHERE u.block_number >= b.min_block AND u.block_time >= b.since
    AND u."from" IN (SELECT wallet FROM members m WHERE m.category = b.category)
)
, flows AS (
  SELECT category, CAST(block_time AS DATE) AS day, direction,
         CASE WHEN direction = 'in' THEN sum(amount_usd) ELSE -sum(amount_usd) END AS flow
  FROM moves GROUP BY category, CAST(block_time AS DATE), direction
), spine AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-10-21', DATE '2026-01-15', INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT 'halcyon traders' AS category, s.day, coalesce(sum(f.flow), 0) AS net
  FROM spine s LEFT JOIN (SELECT * FROM flows WHERE category = 'halcyon traders') f ON f.day = s.day
  GROUP BY s.day
  UNION ALL
  SELECT category, day, sum(coalesce(flow, 0)) FROM flows WHERE category <> 'halcyon traders' GROUP BY 1, 2
)
SELECT category, day, sum(net) OVER (PARTITION BY category ORDER BY day) AS balance FROM daily
