-- Archive name and month of each request with valid dates.
WITH p AS (SELECT url, string_split(url, '/') AS s FROM report_requests),
f AS (
  SELECT url, s[-9] AS site, TRY_CAST(s[-7] AS INTEGER) AS variant,
         CAST(try_strptime(s[-6], '%d-%m-%Y') AS DATE) AS sd, CAST(try_strptime(s[-5], '%d-%m-%Y') AS DATE) AS ed
  FROM p
)
SELECT url,
       site || '/' || site || '_' || strftime(sd, '%Y-%m-%d') || '_' || strftime(ed, '%Y-%m-%d') || '_' || CAST(variant AS VARCHAR) || '.xlsx' AS name,
       CAST(date_trunc('month', sd) AS DATE) AS month
FROM f WHERE sd IS NOT NULL AND ed IS NOT NULL
