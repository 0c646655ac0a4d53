-- Per platform and day: self-trades, their notional and share, and the wallets involved.
WITH fills AS (
  SELECT DISTINCT f.*, c.platform FROM order_fills f
  JOIN (SELECT contract_address, min(platform) AS platform FROM platform_contracts WHERE role = 'exchange' GROUP BY ALL) c
    ON c.contract_address = f.contract_address
), counted AS (
  SELECT platform, CAST(evt_block_time AS DATE) AS day, evt_block_time, evt_tx_hash, evt_index, maker, taker,
         CASE WHEN makerAssetId = '0' THEN takerAssetId ELSE makerAssetId END AS token_id,
         TRY_CAST(CASE WHEN makerAssetId = '0' THEN makerAmountFilled ELSE takerAmountFilled END AS DOUBLE) / 1e18 AS notional,
         fee
  FROM fills WHERE (makerAssetId = '0' OR takerAssetId = '0')
), legs AS (
  SELECT platform, day, notional, maker AS wallet, true AS is_maker FROM counted
  UNION ALL
  SELECT platform, day, notional, taker, false FROM counted WHERE taker <> maker
)
SELECT platform, day, CAST(count(*) FILTER (WHERE maker = taker) AS BIGINT) AS self_fills,
       coalesce(sum(notional) FILTER (WHERE maker = taker), 0) AS self_notional,
       CASE WHEN sum(notional) <> 0 THEN coalesce(sum(notional) FILTER (WHERE maker = taker), 0) / sum(notional) END AS share,
       CAST(count(DISTINCT maker) FILTER (WHERE maker = taker) AS BIGINT) AS wallets
FROM counted GROUP BY platform, day
