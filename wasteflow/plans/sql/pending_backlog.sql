-- PENDING requests per site.
SELECT unidade, CAST(count(*) AS BIGINT) AS qty
FROM report_requests WHERE status = 'PENDING'
GROUP BY unidade
