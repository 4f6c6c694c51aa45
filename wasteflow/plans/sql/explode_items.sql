-- One row per staged waste item with its code, hazard flag and quantities.
WITH a AS (
  SELECT numero, CAST(residuos AS JSON) AS j FROM manifest_staging
  WHERE json_valid(residuos) AND json_type(CAST(residuos AS JSON)) = 'ARRAY'
), i AS (
  SELECT numero, j, UNNEST(range(CAST(json_array_length(j) AS BIGINT))) AS position FROM a
), e AS (
  SELECT numero, position, json_extract(j, '$[' || position || ']') AS it FROM i
), d AS (
  SELECT numero, position, json_extract_string(it, '$.Descricao') AS descr,
         TRY_CAST(json_extract(it, '$.QuantidadeIndicada') AS DOUBLE) AS qi,
         TRY_CAST(json_extract(it, '$.QuantidadeRecebida') AS DOUBLE) AS qr
  FROM e
), c AS (
  SELECT *, split_part(descr, '-', 1) AS prefix FROM d
), k AS (
  SELECT numero, position,
         CASE WHEN regexp_replace(coalesce(descr, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') = '' THEN ''
              WHEN regexp_replace(coalesce(prefix, ''), '[^0-9]', '', 'g') = '' THEN prefix
              ELSE regexp_replace(prefix, '[^0-9]', '', 'g') END AS codigo_residuo,
         coalesce(contains(descr, '(*)'), false) AS perigoso,
         coalesce(qi, 0.0) AS quantidade_indicada, qr AS quantidade_recebida
  FROM c
)
SELECT numero, CAST(position AS INTEGER) AS position, codigo_residuo, perigoso, quantidade_indicada, quantidade_recebida
FROM k WHERE codigo_residuo <> ''
