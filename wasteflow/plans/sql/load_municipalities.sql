-- Municipalities flattened with both region hierarchies; rows without state or immediate region left out; last repeat wins.
WITH d AS (
  SELECT path, from_json(content, '[{"id":"INTEGER","nome":"VARCHAR","microrregiao":{"id":"INTEGER","nome":"VARCHAR","mesorregiao":{"id":"INTEGER","nome":"VARCHAR","UF":{"sigla":"VARCHAR"}}},"regiao-imediata":{"id":"INTEGER","nome":"VARCHAR","regiao-intermediaria":{"id":"INTEGER","nome":"VARCHAR","UF":{"sigla":"VARCHAR"}}}}]') AS arr
  FROM seed_documents WHERE path LIKE 'seeds/municipios/%.json'
), e AS (
  SELECT path, arr, UNNEST(range(CAST(len(arr) AS BIGINT))) AS pos FROM d
), m AS (
  SELECT path, pos, arr[pos + 1] AS x FROM e
), f AS (
  SELECT path, pos, x.id AS codigo_municipio_ibge,
         regexp_replace(coalesce(x.nome, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS nome,
         coalesce(x."regiao-imediata"."regiao-intermediaria".UF.sigla, x.microrregiao.mesorregiao.UF.sigla) AS uf,
         x.microrregiao.id AS microrregiao_id, x.microrregiao.mesorregiao.id AS mesorregiao_id,
         x.microrregiao.mesorregiao.nome AS mesorregiao,
         x."regiao-imediata".id AS regiao_imediata_id, x."regiao-imediata"."regiao-intermediaria".id AS regiao_intermediaria_id
  FROM m
)
SELECT codigo_municipio_ibge, nome, uf, microrregiao_id, mesorregiao_id, mesorregiao, regiao_imediata_id, regiao_intermediaria_id
FROM f WHERE uf IS NOT NULL AND regiao_imediata_id IS NOT NULL AND codigo_municipio_ibge IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_municipio_ibge ORDER BY path DESC, pos DESC) = 1
