WITH records AS (
  SELECT 'sdtm_dm' AS table_name, rec_no, usubjid, NULL::DOUBLE AS seq, age AS amount,
    [studyid, domain, subjid, siteid, ageu, sex, race, arm, actarm, dmdtc] AS texts FROM ${dm}
  UNION ALL SELECT 'sdtm_ex', rec_no, usubjid, exseq, exdose,
    [studyid, domain, extrt, exdosu, exstdtc, exendtc] FROM ${ex}
  UNION ALL SELECT 'sdtm_ds', rec_no, usubjid, dsseq, NULL,
    [studyid, domain, dsgrpid, dscat, dsterm, dsdecod, dsstdtc] FROM ${ds}
  UNION ALL SELECT 'sdtm_ae', rec_no, usubjid, aeseq, NULL,
    [studyid, domain, aeterm, aedecod, aebodsys, aesev, aeser, aerel, aeout, aestdtc, aeendtc]
    FROM ${ae}
)
SELECT table_name, usubjid, seq, count(*) AS n_rows, count(DISTINCT (amount, texts)) AS n_variants,
  min(rec_no) AS first_rec_no
FROM records GROUP BY table_name, usubjid, seq HAVING n_rows > 1
