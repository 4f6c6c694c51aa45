-- Distinct trimmed candidate site codes of the seed list.
WITH l AS (
  SELECT regexp_replace(UNNEST(string_split(content, chr(10))), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS unidade
  FROM seed_documents WHERE path = 'seeds/unidades_possiveis.csv'
)
SELECT DISTINCT unidade FROM l WHERE unidade <> ''
