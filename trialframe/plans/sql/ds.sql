-- Disposition records with their date.
SELECT * REPLACE (if(isnan(dsseq), NULL, dsseq) AS dsseq),
  CASE WHEN regexp_matches(dsstdtc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dsstdtc NOT LIKE '0000%'
    THEN try_cast(dsstdtc[1:10] AS DATE) END AS eosdt
FROM sdtm_ds
