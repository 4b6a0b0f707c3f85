SELECT DISTINCT *, request_ts::DATE AS request_date FROM payload_log
