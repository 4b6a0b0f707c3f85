SELECT url, string_split(url, '/')[-2] AS segment FROM title_pages
