-- Wallets that traded on two or more platforms.
WITH trader AS (
  SELECT platform, unnest([maker, taker]) AS wallet
  FROM order_fills f JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange'
)
SELECT wallet, list(DISTINCT platform ORDER BY platform) AS platforms, count(DISTINCT platform) AS n_platforms
FROM trader WHERE wallet IS NOT NULL GROUP BY wallet HAVING n_platforms > 1
