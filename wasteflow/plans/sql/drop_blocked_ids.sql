-- Stakeholders without placeholder tax ids.
SELECT unidade, cpf_cnpj FROM stakeholder_sites
WHERE regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g') NOT IN ('', '10', '00000000000', '00000000000000')
