-- Every token ever registered by meridian's exchange, canonical base-10 text.
WITH regs AS (
  SELECT r.token0, r.token1 FROM token_registrations r
  JOIN platform_contracts c ON c.contract_address = r.contract_address AND c.role = 'exchange' AND c.platform = 'meridian'
), toks AS (
  SELECT token0 AS t FROM regs UNION ALL SELECT token1 FROM regs
)
SELECT DISTINCT CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END AS token_id FROM toks
