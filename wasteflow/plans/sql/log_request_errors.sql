-- One error row per failed request.
SELECT 'report_download' AS source, url AS reference, last_error AS message,
       to_json({'site': unidade, 'created_by': created_by})::VARCHAR AS extra,
       TIMESTAMP '2026-07-01 00:00:00' AS logged_at
FROM report_requests WHERE status = 'ERROR'
