WITH qualifiers AS (
  SELECT * REPLACE (coalesce(rdomain, '') AS rdomain, key_column AS idvar, coalesce(qnam, '')
    AS qnam)
  FROM ${supp}
)
SELECT table_name, rdomain, idvar, qnam, first(qlabel ORDER BY rec_no) AS qlabel,
  count(*) AS n_rows, count(DISTINCT usubjid) AS n_subjects, count(DISTINCT qval) AS n_values,
  count(*) - count(qval) AS n_null, min(rec_no) AS first_rec_no,
  CASE max(idvar) OVER (PARTITION BY table_name, rdomain) WHEN '' THEN 'subject' ELSE 'record'
    END AS merge_mode
FROM qualifiers GROUP BY table_name, rdomain, idvar, qnam
