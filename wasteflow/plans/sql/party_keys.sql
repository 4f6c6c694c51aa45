-- Digits-only tax id (JSON first, flat column if blank) and trimmed site per party.
WITH p AS (
  SELECT numero, 'generator' AS role, gerador AS js, gerador_cpf_cnpj AS flat FROM manifest_staging
  UNION ALL SELECT numero, 'carrier', transportador, transportador_cpf_cnpj FROM manifest_staging
  UNION ALL SELECT numero, 'receiver', destinador, destinador_cpf_cnpj FROM manifest_staging
), v AS (
  SELECT numero, role, flat,
         CASE WHEN json_valid(js) THEN json_extract_string(js, '$.CpfCnpj') END AS tax,
         CASE WHEN json_valid(js) THEN json_extract_string(js, '$.Unidade') END AS site
  FROM p
), t AS (
  SELECT numero, role,
         CASE WHEN regexp_replace(coalesce(tax, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') = '' THEN flat ELSE tax END AS raw_id,
         substr(regexp_replace(coalesce(site, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), 1, 32) AS site
  FROM v
)
SELECT numero, role, regexp_replace(coalesce(raw_id, ''), '[^0-9]', '', 'g') AS cpf_cnpj, nullif(site, '') AS unidade FROM t
