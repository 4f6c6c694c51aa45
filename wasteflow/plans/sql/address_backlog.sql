-- Distinct 14-digit tax ids with no address and not verified.
SELECT DISTINCT regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g') AS cpf_cnpj
FROM stakeholder_sites
WHERE endereco IS NULL AND NOT coalesce(endereco_verificado, false)
  AND length(regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g')) = 14
