-- Who first sent collateral to each trader.
WITH trader AS (
  SELECT platform, unnest([maker, taker]) AS wallet
  FROM order_fills f JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange'
)
SELECT "to" AS wallet, "from" AS funder, block_time AS first_funded_at, amount_usd
FROM token_transfers
WHERE contract_address IN (SELECT contract_address FROM platform_contracts WHERE role = 'collateral')
  AND "from" <> "to" AND "to" IN (SELECT wallet FROM trader WHERE wallet IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY "to" ORDER BY block_number, evt_index, tx_hash) = 1
