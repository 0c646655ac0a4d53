-- Per platform and week of the first deposit: depositors, and how many of them traded, how soon, and withdrew.
WITH moved AS (
  SELECT DISTINCT t.tx_hash, t.evt_index, t.block_time, t."from", t."to", v.platform, v.contract_address AS vault
  FROM token_transfers t
  JOIN platform_contracts v ON v.role = 'vault' AND v.contract_address IN (t."from", t."to") AND t."from" <> t."to"
  JOIN (SELECT DISTINCT platform, contract_address FROM platform_contracts WHERE role = 'collateral') c
    ON c.platform = v.platform AND c.contract_address = t.contract_address
  WHERE t.amount_raw::DOUBLE > 0
), depositor AS (
  SELECT platform, "from" AS wallet, min(block_time) AS start FROM moved
  WHERE "to" = vault AND hex("from") <> repeat('0', 40) AND "from" NOT IN (SELECT contract_address FROM platform_contracts)
  GROUP BY ALL
), fill AS (
  SELECT f.evt_block_time AS traded_at, f.maker, f.taker, e.platform
  FROM order_fills f JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts
                           WHERE role = 'exchange' GROUP BY ALL) e USING (contract_address)
), traded AS (
  SELECT platform, maker AS wallet, traded_at FROM fill UNION SELECT platform, taker, traded_at FROM fill
), outcome AS (
  SELECT d.platform, date_trunc('week', d.start)::DATE AS cohort_week,
         EXISTS (SELECT 1 FROM traded t WHERE t.platform = d.platform AND t.wallet = d.wallet AND t.traded_at < d.start) AS before,
         (SELECT min(traded_at) FROM traded t WHERE t.platform = d.platform AND t.wallet = d.wallet AND t.traded_at >= d.start) - d.start AS lag,
         EXISTS (SELECT 1 FROM moved m WHERE m.platform = d.platform AND m."from" = m.vault AND m."to" = d.wallet
                 AND m.block_time >= d.start) AS withdrew
  FROM depositor d
)
SELECT platform, cohort_week, count(*) AS depositors, count(*) FILTER (before) AS traded_before, count(lag) AS traded,
       count(*) FILTER (lag < INTERVAL 168 HOUR) AS traded_7d, count(*) FILTER (withdrew) AS withdrew,
       median(epoch(lag) / 3600) AS median_hours
FROM outcome GROUP BY ALL
