-- One row per market listing of the meridian catalogue pages.
SELECT CAST(p.page AS INTEGER) AS page, CAST(u.idx AS INTEGER) AS position,
       u.m->>'condition_id' AS condition_id,
       lpad(regexp_replace(lower(u.m->>'condition_id'), '^0x', ''), 64, '0') AS condition_hex,
       u.m->>'question' AS question, p.fetched_at
FROM catalogue_pages p,
     LATERAL (SELECT unnest(range(CAST(json_array_length(p.body->'markets') AS BIGINT))) AS idx,
                     unnest(from_json(p.body->'markets', '["json"]')) AS m) u
WHERE p.page BETWEEN 1 AND (SELECT CAST(body->'pagination'->>'totalPages' AS INTEGER) FROM catalogue_pages WHERE page = 1)
