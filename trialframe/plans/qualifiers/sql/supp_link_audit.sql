WITH parents AS (
  SELECT 'DS' AS code, usubjid, dsseq AS seq, dsgrpid AS group_id FROM sdtm_ds
  UNION ALL SELECT 'AE', usubjid, aeseq, NULL FROM sdtm_ae
  UNION ALL SELECT 'DM', usubjid, NULL, NULL FROM sdtm_dm
), judged AS (
  SELECT table_name, rec_no, usubjid, CASE
    WHEN rdomain IS DISTINCT FROM code THEN 'wrong_domain'
    WHEN coalesce(qnam, '') = '' THEN 'no_name'
    WHEN code || ':' || key_column
      NOT IN ('DM:', 'DS:', 'DS:DSSEQ', 'DS:DSGRPID', 'AE:', 'AE:AESEQ') THEN 'unknown_idvar'
    WHEN key_column LIKE '%SEQ' AND key_number IS NULL THEN 'bad_key'
    WHEN NOT EXISTS (FROM parents p WHERE p.code = q.code AND p.usubjid = q.usubjid)
      THEN 'no_subject'
    WHEN key_column LIKE '%SEQ' AND NOT EXISTS (
      FROM parents p WHERE p.code = q.code AND p.usubjid = q.usubjid AND seq = key_number
    ) THEN 'no_record'
    WHEN key_column = 'DSGRPID' AND NOT EXISTS (
      FROM parents p WHERE p.code = q.code AND p.usubjid = q.usubjid AND group_id = idvarval
    ) THEN 'no_record'
    END AS problem
  FROM ${supp} q
)
SELECT * FROM judged WHERE problem IS NOT NULL
