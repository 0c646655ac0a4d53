-- Newest metadata row per normalized condition key, with its display name.
WITH named AS (
  SELECT lower(regexp_replace(condition_id, '^0x', '')) AS condition_key,
         market_id, title, title_short, create_time,
         split_part(coalesce(nullif(title_short, ''), nullif(title, '')), ' - ', 1) AS market_name
  FROM market_metadata
  WHERE condition_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY condition_key
          ORDER BY create_time DESC, market_name DESC NULLS LAST, market_id DESC, title DESC NULLS LAST, title_short DESC NULLS LAST) AS rn
  FROM named
)
SELECT condition_key, market_id, title, title_short, create_time, market_name FROM ranked WHERE rn = 1
