-- Rows of each file's sheet with the largest used area (lower sheet on a tie).
WITH a AS (
  SELECT file_name, sheet_no, CAST(max(row_no) AS BIGINT) * max(len(cells)) AS area FROM sheet_rows GROUP BY 1, 2
), b AS (
  SELECT file_name, sheet_no FROM a
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY area DESC, sheet_no) = 1
)
SELECT r.file_name, r.sheet_no, r.row_no, r.cells FROM sheet_rows r JOIN b USING (file_name, sheet_no)
