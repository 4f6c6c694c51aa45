-- Uncovered range of each stakeholder (as_of 2026-07-01, origin 2020-01-01) cut into months.
WITH r AS (
  SELECT unidade, cpf_cnpj,
         CAST(COALESCE(data_final + INTERVAL 1 DAY, DATE '2020-01-01') AS DATE) AS s,
         DATE '2026-06-30' AS e
  FROM stakeholder_sites
), m AS (
  SELECT unidade, cpf_cnpj, s, e,
         CAST(UNNEST(generate_series(CAST(date_trunc('month', s) AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM r WHERE s <= e
)
SELECT unidade, cpf_cnpj, greatest(s, month) AS window_start, least(e, CAST(last_day(month) AS DATE)) AS window_end
FROM m
