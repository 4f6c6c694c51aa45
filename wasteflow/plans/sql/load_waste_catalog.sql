-- Waste catalog: first row per non-blank code, hazard flag, default unit by abbreviation then description.
WITH w AS (
  SELECT from_json(content, '[{"codigo_residuo":"VARCHAR","descricao":"VARCHAR","perigoso":"INTEGER","unidade_medida_sigla":"VARCHAR"}]') AS arr
  FROM seed_documents WHERE path = 'seeds/residuo.json'
), e AS (
  SELECT arr, UNNEST(range(CAST(len(arr) AS BIGINT))) AS pos FROM w
), c AS (
  SELECT pos, regexp_replace(coalesce(arr[pos + 1].codigo_residuo, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS code, arr[pos + 1] AS o FROM e
), f AS (
  SELECT code, first(o ORDER BY pos) AS o FROM c WHERE code <> '' GROUP BY code
), ud AS (
  SELECT UNNEST(from_json(content, '[{"uniCodigo":"INTEGER","uniDescricao":"VARCHAR","uniSigla":"VARCHAR"}]')) AS u,
         UNNEST(range(CAST(json_array_length(content) AS BIGINT))) AS pos
  FROM seed_documents WHERE path = 'seeds/unidade.json'
), u AS (
  SELECT u.uniCodigo AS code,
         upper(regexp_replace(coalesce(first(u.uniDescricao ORDER BY pos), ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS d,
         upper(regexp_replace(coalesce(first(u.uniSigla ORDER BY pos), ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS s
  FROM ud WHERE u.uniCodigo IS NOT NULL GROUP BY u.uniCodigo
), t AS (
  SELECT code, o, upper(regexp_replace(coalesce(o.unidade_medida_sigla, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS ut FROM f
)
SELECT code AS codigo_residuo,
       regexp_replace(coalesce(o.descricao, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS descricao,
       coalesce(o.perigoso <> 0, false) AS perigoso,
       coalesce((SELECT min(u.code) FROM u WHERE u.s = t.ut), (SELECT min(u.code) FROM u WHERE u.d = t.ut)) AS codigo_unidade_padrao
FROM t
