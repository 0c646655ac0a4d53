-- Fills of the registry venue with one registered token; the other side pays.
WITH venue AS (
  SELECT contract_address FROM platform_contracts WHERE role = 'exchange' AND platform = 'meridian'
), token AS (
  SELECT unnest([token0, token1]) AS id FROM token_registrations SEMI JOIN venue USING (contract_address)
), fill AS (
  SELECT DISTINCT evt_tx_hash, evt_index, evt_block_number, date_trunc('day', evt_block_time)::TIMESTAMP AS day, maker, taker,
         makerAssetId, takerAssetId, makerAmountFilled, takerAmountFilled,
         makerAssetId IN (SELECT id FROM token WHERE id IS NOT NULL) AS of_maker,
         takerAssetId IN (SELECT id FROM token WHERE id IS NOT NULL) AS of_taker
  FROM order_fills SEMI JOIN venue USING (contract_address)
)
SELECT evt_tx_hash, evt_index, evt_block_number, day, maker, taker, CASE WHEN of_maker THEN makerAssetId ELSE takerAssetId END AS token_id,
       CASE WHEN of_maker THEN takerAmountFilled ELSE makerAmountFilled END::DOUBLE / 1e18 AS notional, notional / 2 AS volume
FROM fill WHERE of_maker <> of_taker
