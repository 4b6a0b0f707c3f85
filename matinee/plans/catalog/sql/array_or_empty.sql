SELECT url, coalesce(genres, []) AS genres FROM title_pages
