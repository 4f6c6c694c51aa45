-- Latest change event per stakeholder by event time, then id.
SELECT unidade, cpf_cnpj, event_id, event_name, event_ts FROM (
  SELECT DISTINCT unidade, cpf_cnpj, event_id, event_name, event_ts FROM stakeholder_changes
) QUALIFY row_number() OVER (PARTITION BY unidade, cpf_cnpj ORDER BY event_ts DESC NULLS LAST, event_id DESC) = 1
