-- Dosing records with their dates.
SELECT * REPLACE (
    if(isnan(exseq), NULL, exseq) AS exseq, if(isnan(exdose), NULL, exdose) AS exdose
  ),
  CASE WHEN regexp_matches(exstdtc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND exstdtc NOT LIKE '0000%'
    THEN try_cast(exstdtc[1:10] AS DATE) END AS start_date,
  CASE WHEN regexp_matches(exendtc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND exendtc NOT LIKE '0000%'
    THEN try_cast(exendtc[1:10] AS DATE) END AS end_date
FROM sdtm_ex
