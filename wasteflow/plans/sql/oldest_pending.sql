-- First 1000 PENDING requests by creation time, then url.
SELECT url, created_dt FROM report_requests
WHERE status = 'PENDING'
ORDER BY created_dt NULLS LAST, url
LIMIT 1000
