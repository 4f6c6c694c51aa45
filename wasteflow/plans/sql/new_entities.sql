-- Distinct digits-only tax ids after the placeholder filter, named after their lowest site.
WITH s AS (
  SELECT regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g') AS id, unidade, nome FROM stakeholder_sites
)
SELECT id AS cpf_cnpj, first(nome ORDER BY unidade, nome NULLS FIRST) AS nome
FROM s WHERE id NOT IN ('', '10', '00000000000', '00000000000000')
GROUP BY id
