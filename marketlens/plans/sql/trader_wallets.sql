-- Distinct makers and takers per platform.
SELECT DISTINCT c.platform, w.wallet FROM order_fills f
JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange',
LATERAL (SELECT f.maker AS wallet UNION ALL SELECT f.taker) w
