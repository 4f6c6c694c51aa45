-- Site, variant, dates, prefix and tail parsed out of each request url.
WITH p AS (SELECT url, string_split(url, '/') AS s FROM report_requests)
SELECT url,
       s[-9] AS site,
       TRY_CAST(s[-7] AS INTEGER) AS variant,
       CAST(try_strptime(s[-6], '%d-%m-%Y') AS DATE) AS start_date,
       CAST(try_strptime(s[-5], '%d-%m-%Y') AS DATE) AS end_date,
       substr(url, 1, strpos(url, '/' || s[-6] || '/') - 1) AS prefix,
       substr(url, length(url) - strpos(reverse(url), reverse('/' || s[-5] || '/')) + 2) AS tail
FROM p
