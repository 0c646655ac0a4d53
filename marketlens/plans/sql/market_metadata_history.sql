-- Versioned history of halcyon market names per normalized condition key.
WITH named AS (
  SELECT DISTINCT lower(regexp_replace(condition_id, '^0x', '')) AS condition_key, market_id, title, title_short,
         status, category, create_time,
         split_part(coalesce(nullif(title_short, ''), nullif(title, '')), ' - ', 1) AS market_name
  FROM (SELECT DISTINCT * FROM market_metadata) WHERE condition_id IS NOT NULL
), v AS (
  SELECT *, row_number() OVER w AS version, lead(create_time) OVER w AS valid_to, lead(market_id) OVER w AS nxt
  FROM named
  WINDOW w AS (PARTITION BY condition_key ORDER BY create_time, market_name NULLS FIRST, market_id,
               title NULLS FIRST, title_short NULLS FIRST, status NULLS FIRST, category NULLS FIRST)
)
SELECT condition_key, CAST(version AS INTEGER) AS version, market_id, market_name, create_time AS valid_from,
       valid_to, nxt IS NULL AS is_current
FROM v
