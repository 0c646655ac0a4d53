-- For each pair of platforms with traders, shared and exclusive wallets and their Jaccard index.
WITH tw AS (
  SELECT DISTINCT c.platform, w.wallet FROM order_fills f
  JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange',
  LATERAL (SELECT f.maker AS wallet UNION ALL SELECT f.taker) w
), sizes AS (SELECT platform, count(*) AS n FROM tw GROUP BY 1),
pairs AS (SELECT a.platform AS platform_a, b.platform AS platform_b, a.n AS na, b.n AS nb
          FROM sizes a JOIN sizes b ON a.platform < b.platform),
shared AS (SELECT a.platform AS platform_a, b.platform AS platform_b, count(*) AS s
           FROM tw a JOIN tw b ON a.wallet = b.wallet AND a.platform < b.platform GROUP BY 1, 2)
SELECT p.platform_a, p.platform_b, CAST(coalesce(s.s, 0) AS BIGINT) AS shared,
       CAST(p.na - coalesce(s.s, 0) AS BIGINT) AS only_a, CAST(p.nb - coalesce(s.s, 0) AS BIGINT) AS only_b,
       coalesce(s.s, 0) / (p.na + p.nb - coalesce(s.s, 0)) AS jaccard
FROM pairs p LEFT JOIN shared s USING (platform_a, platform_b)
