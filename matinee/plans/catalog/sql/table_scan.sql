SELECT * FROM title_pages
