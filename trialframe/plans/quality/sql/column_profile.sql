WITH texts AS (
  SELECT 'sdtm_dm' AS table_name, COLUMNS(*)::VARCHAR FROM sdtm_dm
  UNION ALL BY NAME SELECT 'sdtm_ex' AS table_name, COLUMNS(*)::VARCHAR FROM sdtm_ex
  UNION ALL BY NAME SELECT 'sdtm_ds' AS table_name, COLUMNS(*)::VARCHAR FROM sdtm_ds
  UNION ALL BY NAME SELECT 'sdtm_ae' AS table_name, COLUMNS(*)::VARCHAR FROM sdtm_ae
  UNION ALL BY NAME SELECT 'sdtm_suppdm' AS table_name, COLUMNS(*)::VARCHAR FROM sdtm_suppdm
  UNION ALL BY NAME SELECT 'sdtm_suppds' AS table_name, COLUMNS(*)::VARCHAR FROM sdtm_suppds
  UNION ALL BY NAME SELECT 'sdtm_suppae' AS table_name, COLUMNS(*)::VARCHAR FROM sdtm_suppae
), cells AS (
  SELECT *, true AS is_cell
  FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
), listed AS (
  SELECT table_name, column_name, ordinal_position::INT AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'text' WHEN 'BIGINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'number' ELSE 'timestamp' END AS data_kind
  FROM information_schema.columns WHERE table_name SIMILAR TO 'sdtm_(supp)?(dm|ex|ds|ae)'
), valued AS (
  SELECT *, CASE WHEN data_kind = 'number'
    THEN (nullif(try_cast(cell AS DOUBLE), 'NaN'::DOUBLE) + 0.0)::VARCHAR ELSE cell END AS val
  FROM listed LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, column_no, data_kind, count(is_cell) AS n_rows,
  n_rows - count(val) AS n_null,
  count(*) FILTER (regexp_full_match(val, '[ \t\n\v\f\r]*')) AS n_blank,
  count(DISTINCT val) AS n_distinct, max(strlen(val)) FILTER (data_kind = 'text')::INT AS max_bytes,
  n_null + n_blank = n_rows AS all_missing
FROM valued GROUP BY table_name, column_name, column_no, data_kind
