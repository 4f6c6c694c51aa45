-- Trimmed, non-blank label values of the three seed arrays, first spelling per lookup key.
WITH d AS (
  SELECT CASE path WHEN 'seeds/situacao.json' THEN 'status' WHEN 'seeds/tipoManifesto.json' THEN 'manifest_type'
                   WHEN 'seeds/tratamento.json' THEN 'treatment' END AS kind,
         CAST(content AS VARCHAR[]) AS arr
  FROM seed_documents WHERE path IN ('seeds/situacao.json', 'seeds/tipoManifesto.json', 'seeds/tratamento.json')
), v AS (
  SELECT kind, UNNEST(range(CAST(len(arr) AS BIGINT))) AS pos, arr FROM d
), t AS (
  SELECT kind, pos, regexp_replace(arr[pos + 1], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS descricao FROM v
)
SELECT kind, first(descricao ORDER BY pos) AS descricao
FROM t WHERE descricao <> ''
GROUP BY kind, upper(strip_accents(descricao))
