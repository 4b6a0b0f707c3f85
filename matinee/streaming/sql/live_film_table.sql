WITH crawled AS ${page_upsert}, title_pages AS (SELECT * EXCLUDE (page_id, action, line_id) FROM crawled)
SELECT * FROM ${movies_info}
