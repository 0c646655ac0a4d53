-- Collateral transfers of at least 100,000 USD with a trading wallet on either side.
WITH trader AS (
  SELECT wallet, list(DISTINCT platform) AS platforms
  FROM (SELECT platform, unnest([maker, taker]) AS wallet
        FROM order_fills f JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange')
  GROUP BY wallet
), large AS (
  SELECT DISTINCT tx_hash, evt_index, block_time, "from", "to", amount_usd FROM token_transfers
  WHERE amount_usd >= 100000 AND contract_address IN (SELECT contract_address FROM platform_contracts WHERE role = 'collateral')
)
SELECT tx_hash, evt_index, block_time, "from", "to", amount_usd, s.wallet IS NOT NULL AS from_is_trader,
       r.wallet IS NOT NULL AS to_is_trader,
       list_sort(list_distinct(coalesce(s.platforms, []) || coalesce(r.platforms, []))) AS platforms
FROM large l LEFT JOIN trader s ON s.wallet = l."from" LEFT JOIN trader r ON r.wallet = l."to"
WHERE from_is_trader OR to_is_trader
