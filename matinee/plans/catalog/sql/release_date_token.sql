SELECT url, details_release_date, date_of_release FROM ${dated_pages}
