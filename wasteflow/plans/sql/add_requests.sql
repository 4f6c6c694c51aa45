-- Existing requests kept; planned urls not present added as PENDING.
WITH r AS (
  SELECT unidade, CAST(COALESCE(data_final + INTERVAL 1 DAY, DATE '2020-01-01') AS DATE) AS s, DATE '2026-06-30' AS e
  FROM stakeholder_sites
), m AS (
  SELECT unidade, s, e,
         CAST(UNNEST(generate_series(CAST(date_trunc('month', s) AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM r WHERE s <= e
), w AS (
  SELECT unidade, greatest(s, month) AS ws, least(e, CAST(last_day(month) AS DATE)) AS we FROM m
), t(variant, tail) AS (VALUES (8, '5/0/9/0'), (5, '8/0/9/0'), (9, '8/0/5/0')),
p AS (
  SELECT 'https://example.invalid/api/mtr/report/' || unidade || '/18/' || variant || '/'
           || strftime(ws, '%d-%m-%Y') || '/' || strftime(we, '%d-%m-%Y') || '/' || tail AS url, unidade
  FROM w, t
)
SELECT url, unidade, status, last_error FROM report_requests
UNION ALL
SELECT url, min(unidade), 'PENDING', NULL FROM p
WHERE url NOT IN (SELECT url FROM report_requests)
GROUP BY url
