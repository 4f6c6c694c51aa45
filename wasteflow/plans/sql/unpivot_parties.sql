-- Raw party fields per staged manifest, generator 0, carrier 1, receiver 2.
WITH p AS (
  SELECT numero, 0 AS role, gerador AS js FROM manifest_staging
  UNION ALL SELECT numero, 1, transportador FROM manifest_staging
  UNION ALL SELECT numero, 2, destinador FROM manifest_staging
)
SELECT numero, role,
       CASE WHEN json_valid(js) THEN json_extract_string(js, '$.Unidade') END AS unidade,
       CASE WHEN json_valid(js) THEN json_extract_string(js, '$.CpfCnpj') END AS cpf_cnpj,
       CASE WHEN json_valid(js) THEN json_extract_string(js, '$.Nome') END AS nome,
       CASE WHEN role = 1 AND json_valid(js) THEN json_extract_string(js, '$.Motorista') END AS motorista
FROM p
