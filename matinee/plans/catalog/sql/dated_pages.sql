SELECT *, string_split(date_of_release, '/')[-1] AS release_year
FROM (SELECT *, string_split(details_release_date, ' ')[1] AS date_of_release FROM title_pages)
