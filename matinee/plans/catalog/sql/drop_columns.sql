SELECT * EXCLUDE (ml20_genres) FROM ${metadata_join}
