SELECT request_id, answer FROM ${response_payload} WHERE status = 'ok' AND answer IS NOT NULL
