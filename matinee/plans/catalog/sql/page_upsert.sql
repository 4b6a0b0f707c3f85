WITH stored AS (SELECT nullif(regexp_extract(url, '/t+([0-9]+)', 1), '') AS page_id, * FROM main.title_pages),
newest AS (
    SELECT regexp_extract(url, '/t+([0-9]+)', 1) AS page_id, * FROM ${json_ingest}
    WHERE page_id <> ''
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, line_id DESC) = 1
)
SELECT page_id, if(page_id IN (SELECT page_id FROM stored), 'updated', 'inserted') AS action,
       * EXCLUDE (page_id, fetched_at)
FROM newest
UNION ALL
SELECT page_id, 'kept', NULL, * EXCLUDE (page_id) FROM stored ANTI JOIN newest USING (page_id)
