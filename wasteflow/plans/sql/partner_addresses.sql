-- One address per (site, company id) from usable partner responses, keys matched ignoring case.
WITH r AS (
  SELECT response_id, fetched_at, CAST(body AS JSON) AS j FROM partner_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), k AS (
  SELECT response_id, fetched_at, j,
         list_filter(json_keys(j), lambda x: lower(x) = 'erro')[1] AS k_erro,
         list_filter(json_keys(j), lambda x: lower(x) = 'objetoresposta')[1] AS k_obj
  FROM r
), ok AS (
  SELECT response_id, fetched_at, json_extract(j, '$."' || k_obj || '"') AS arr FROM k
  WHERE lower(regexp_replace(coalesce(json_extract_string(j, '$."' || k_erro || '"'), ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) <> 'true'
    AND k_obj IS NOT NULL AND json_type(json_extract(j, '$."' || k_obj || '"')) = 'ARRAY'
), e AS (
  SELECT response_id, fetched_at, pos, json_extract(arr, '$[' || pos || ']') AS it
  FROM (SELECT response_id, fetched_at, arr, UNNEST(range(CAST(json_array_length(arr) AS BIGINT))) AS pos FROM ok)
), f AS (
  SELECT response_id, fetched_at, pos, it,
         list_filter(json_keys(it), lambda x: lower(x) = 'parcodigo')[1] AS kc,
         list_filter(json_keys(it), lambda x: lower(x) = 'pardescricao')[1] AS kd,
         list_filter(json_keys(it), lambda x: lower(x) = 'jurcnpj')[1] AS kj,
         list_filter(json_keys(it), lambda x: lower(x) = 'paeendereco')[1] AS ka
  FROM e WHERE json_type(it) = 'OBJECT'
), v AS (
  SELECT response_id, fetched_at, pos,
         CAST(TRY_CAST(json_extract_string(it, '$."' || kc || '"') AS BIGINT) AS VARCHAR) AS unidade,
         json_extract_string(it, '$."' || kd || '"') AS descr,
         json_extract_string(it, '$."' || kj || '"') AS jur,
         json_extract_string(it, '$."' || ka || '"') AS addr
  FROM f
), firsts AS (
  SELECT * FROM v WHERE unidade IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY response_id, unidade ORDER BY pos) = 1
), kept AS (
  SELECT response_id, fetched_at, unidade,
         regexp_replace(coalesce(jur, ''), '[^0-9]', '', 'g') AS cpf_cnpj,
         regexp_replace(coalesce(descr, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS d,
         regexp_replace(coalesce(addr, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS a
  FROM firsts
)
SELECT unidade, cpf_cnpj, CASE WHEN d = '' THEN 'SEM NOME' ELSE d END AS nome, a AS endereco
FROM kept WHERE length(cpf_cnpj) = 14 AND a <> ''
QUALIFY row_number() OVER (PARTITION BY unidade, cpf_cnpj ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
