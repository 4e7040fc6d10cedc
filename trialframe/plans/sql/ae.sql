-- Adverse events with their dates.
SELECT * REPLACE (if(isnan(aeseq), NULL, aeseq) AS aeseq),
  CASE WHEN regexp_matches(aestdtc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND aestdtc NOT LIKE '0000%'
    THEN try_cast(aestdtc[1:10] AS DATE) END AS astdt,
  CASE WHEN regexp_matches(aeendtc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND aeendtc NOT LIKE '0000%'
    THEN try_cast(aeendtc[1:10] AS DATE) END AS aendt
FROM sdtm_ae
