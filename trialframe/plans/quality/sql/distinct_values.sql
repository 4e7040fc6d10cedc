SELECT column_name,
  row_number() OVER (PARTITION BY column_name ORDER BY min(rec_no))::INT AS appearance_no,
  category, count(*) AS n, min(rec_no) AS first_rec_no
FROM (
  SELECT column_name, category, rec_no
  FROM sdtm_dm UNPIVOT INCLUDE NULLS (category FOR column_name IN (sex, race, arm, actarm))
  UNION ALL SELECT 'dsdecod', dsdecod, rec_no FROM sdtm_ds
  UNION ALL SELECT 'qnam', qnam, rec_no FROM sdtm_suppdm
)
GROUP BY column_name, category
