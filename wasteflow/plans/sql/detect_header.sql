-- Header row of each file's picked sheet: most cells with a header hint among rows 1 to 20.
WITH a AS (
  SELECT file_name, sheet_no, CAST(max(row_no) AS BIGINT) * max(len(cells)) AS area FROM sheet_rows GROUP BY 1, 2
), b AS (
  SELECT file_name, sheet_no FROM a
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY area DESC, sheet_no) = 1
), p AS (
  SELECT r.* FROM sheet_rows r JOIN b USING (file_name, sheet_no)
), s AS (
  SELECT file_name, row_no,
         len(list_filter(cells, lambda x: regexp_replace(coalesce(x, ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') <> ''
             AND regexp_matches(lower(regexp_replace(strip_accents(regexp_replace(x, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '[^\p{L}\p{Nd}]', '', 'g')),
                                'numero|mtr|tipo|emissao|situacao|gerador|transportador|destinador|cpf|cnpj|residuo'))) AS score
  FROM p WHERE row_no BETWEEN 1 AND 20
), best AS (
  SELECT file_name, row_no, score FROM s
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY score DESC, row_no) = 1
), f AS (SELECT file_name, sheet_no, min(row_no) AS first_row FROM p GROUP BY 1, 2)
SELECT f.file_name, f.sheet_no,
       CASE WHEN best.score > 0 THEN best.row_no ELSE f.first_row END AS header_row,
       CAST(coalesce(best.score, 0) AS INTEGER) AS score
FROM f LEFT JOIN best USING (file_name)
