-- Units and classes by code, first occurrence in array order, text trimmed.
WITH u AS (
  SELECT 'unit' AS kind, UNNEST(from_json(content, '[{"uniCodigo":"INTEGER","uniDescricao":"VARCHAR","uniSigla":"VARCHAR"}]')) AS o,
         UNNEST(range(CAST(json_array_length(content) AS BIGINT))) AS pos
  FROM seed_documents WHERE path = 'seeds/unidade.json'
), c AS (
  SELECT 'class' AS kind, UNNEST(from_json(content, '[{"claCodigo":"INTEGER","claDescricao":"VARCHAR","claResolucao":"VARCHAR"}]')) AS o,
         UNNEST(range(CAST(json_array_length(content) AS BIGINT))) AS pos
  FROM seed_documents WHERE path = 'seeds/classe.json'
), all_rows AS (
  SELECT kind, pos, o.uniCodigo AS code, o.uniDescricao AS d, o.uniSigla AS x FROM u
  UNION ALL SELECT kind, pos, o.claCodigo, o.claDescricao, o.claResolucao FROM c
)
SELECT kind, code,
       regexp_replace(coalesce(first(d ORDER BY pos), ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS descricao,
       regexp_replace(coalesce(first(x ORDER BY pos), ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS extra
FROM all_rows WHERE code IS NOT NULL
GROUP BY kind, code
