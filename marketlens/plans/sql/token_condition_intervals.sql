-- Block ranges during which each condition is a meridian token's current registration.
WITH regs AS (
  SELECT r.evt_block_number AS blk, lower(hex(r.conditionId)) AS condition_hex, r.token0, r.token1
  FROM token_registrations r
  JOIN platform_contracts c ON c.contract_address = r.contract_address AND c.role = 'exchange' AND c.platform = 'meridian'
), points AS (
  SELECT CASE WHEN ltrim(token0, '0') = '' THEN '0' ELSE ltrim(token0, '0') END AS token_id, blk, condition_hex FROM regs
  UNION ALL
  SELECT CASE WHEN ltrim(token1, '0') = '' THEN '0' ELSE ltrim(token1, '0') END, blk, condition_hex FROM regs
), per_block AS (
  SELECT token_id, blk, max(condition_hex) AS condition_hex FROM points GROUP BY 1, 2
)
SELECT token_id, blk AS start_block,
       (SELECT min(b.blk) FROM per_block b WHERE b.token_id = a.token_id AND b.blk > a.blk) AS end_block,
       condition_hex
FROM per_block a
