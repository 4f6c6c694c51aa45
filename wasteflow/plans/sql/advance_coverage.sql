-- Planned range recorded as the coverage of every stakeholder with a non-empty range.
WITH r AS (
  SELECT *, CAST(COALESCE(data_final + INTERVAL 1 DAY, DATE '2020-01-01') AS DATE) AS s, DATE '2026-06-30' AS e
  FROM stakeholder_sites
)
SELECT unidade, cpf_cnpj,
       CASE WHEN s <= e THEN s ELSE data_inicial END AS data_inicial,
       CASE WHEN s <= e THEN e ELSE data_final END AS data_final
FROM r
