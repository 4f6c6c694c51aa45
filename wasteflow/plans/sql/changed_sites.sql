-- With no stored sites yet, every site row of a stored entity is new.
WITH s AS (
  SELECT regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g') AS id, unidade, nome FROM stakeholder_sites
), c AS (
  SELECT DISTINCT id FROM s WHERE id NOT IN ('', '10', '00000000000', '00000000000000')
), r AS (
  SELECT regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS id, CAST(body AS JSON) AS j
  FROM registry_responses WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), hits AS (
  SELECT DISTINCT id FROM r WHERE id <> '' AND regexp_replace(coalesce(json_extract_string(j, '$.cnpj'), ''), '[^0-9]', '', 'g') = id
), e AS (
  SELECT id FROM c WHERE length(id) = 11 OR id IN (SELECT id FROM hits)
), rows AS (
  SELECT regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g') AS id,
         substr(regexp_replace(coalesce(unidade, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), 1, 32) AS site,
         cpf_cnpj AS raw,
         substr(nullif(regexp_replace(coalesce(endereco, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ''), 1, 500) AS endereco
  FROM stakeholder_sites
)
SELECT id AS cpf_cnpj, site AS unidade, first(endereco ORDER BY raw, endereco NULLS FIRST) AS endereco
FROM rows WHERE id <> '' AND site <> '' AND id IN (SELECT id FROM e)
GROUP BY id, site
