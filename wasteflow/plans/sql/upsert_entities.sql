-- Merging a run's entities into the entities of the same run changes nothing.
WITH s AS (
  SELECT regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g') AS id, unidade, nome FROM stakeholder_sites
), c AS (
  SELECT id, first(nome ORDER BY unidade, nome NULLS FIRST) AS nome FROM s
  WHERE id NOT IN ('', '10', '00000000000', '00000000000000') GROUP BY id
), r AS (
  SELECT regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS id, fetched_at, response_id, CAST(body AS JSON) AS j
  FROM registry_responses WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), latest AS (
  SELECT * FROM r
  WHERE id <> '' AND regexp_replace(coalesce(json_extract_string(j, '$.cnpj'), ''), '[^0-9]', '', 'g') = id
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
), t AS (
  SELECT c.id, c.nome, latest.j, length(c.id) = 11 AS person, latest.id IS NOT NULL AS hit
  FROM c LEFT JOIN latest ON latest.id = c.id
)
SELECT id AS cpf_cnpj, CASE WHEN person THEN 'F' ELSE 'J' END AS tipo_pessoa,
              CASE WHEN NOT person AND nullif(regexp_replace(coalesce(json_extract_string(j, '$.razao_social'), ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') IS NOT NULL
            THEN regexp_replace(json_extract_string(j, '$.razao_social'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')
            ELSE regexp_replace(coalesce(nome, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') END AS nome_razao_social,
       'unchanged' AS action
FROM t WHERE person OR hit
