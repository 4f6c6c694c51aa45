-- Numeric candidates above the highest numeric probed code.
WITH l AS (
  SELECT regexp_replace(UNNEST(string_split(content, chr(10))), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS unidade
  FROM seed_documents WHERE path = 'seeds/unidades_possiveis.csv'
), c AS (SELECT DISTINCT unidade FROM l WHERE unidade <> ''),
m AS (SELECT max(TRY_CAST(unidade AS BIGINT)) AS mx FROM site_probes)
SELECT unidade FROM c, m
WHERE TRY_CAST(unidade AS BIGINT) IS NOT NULL AND (mx IS NULL OR TRY_CAST(unidade AS BIGINT) > mx)
