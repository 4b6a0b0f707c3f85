SELECT url, details_release_date, date_of_release, release_year FROM ${dated_pages}
