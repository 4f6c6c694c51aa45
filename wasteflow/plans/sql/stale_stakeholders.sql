-- Stakeholders never planned, or planned only to before 2026-07-01.
SELECT unidade, cpf_cnpj, data_final
FROM stakeholder_sites
WHERE data_final IS NULL OR data_final < DATE '2026-07-01'
