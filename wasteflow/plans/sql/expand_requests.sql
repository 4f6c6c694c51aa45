-- Three request urls per planned month window; repeated urls once.
WITH r AS (
  SELECT unidade, cpf_cnpj,
         CAST(COALESCE(data_final + INTERVAL 1 DAY, DATE '2020-01-01') AS DATE) AS s,
         DATE '2026-06-30' AS e
  FROM stakeholder_sites
), m AS (
  SELECT unidade, s, e,
         CAST(UNNEST(generate_series(CAST(date_trunc('month', s) AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM r WHERE s <= e
), w AS (
  SELECT unidade, greatest(s, month) AS window_start, least(e, CAST(last_day(month) AS DATE)) AS window_end FROM m
), t(variant, tail) AS (VALUES (8, '5/0/9/0'), (5, '8/0/9/0'), (9, '8/0/5/0'))
SELECT DISTINCT
  'https://example.invalid/api/mtr/report/' || unidade || '/18/' || variant || '/'
    || strftime(window_start, '%d-%m-%Y') || '/' || strftime(window_end, '%d-%m-%Y') || '/' || tail AS url,
  unidade, variant, window_start, window_end
FROM w, t
