SELECT request_id, n_documents, format(e'context:({})\nQuestion: [{}]\nAnswer:\n', context, query) AS prompt
FROM ${stuff_context} JOIN ${request_payload} USING (request_id)
WHERE row_index = 0 AND query IS NOT NULL
