-- Each subject's latest disposition event and the status that it gives.
SELECT *,
  CASE WHEN dsdecod IN ('COMPLETED', 'ONGOING') THEN dsdecod
    WHEN dsdecod = 'SCREEN FAILURE' THEN 'NOT STARTED' ELSE 'DISCONTINUED' END AS eosstt,
  CASE WHEN eosstt = 'DISCONTINUED' THEN dsdecod ELSE '' END AS dcsreas
FROM ${ds} WHERE dscat = 'DISPOSITION EVENT'
QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY eosdt DESC NULLS LAST, rec_no) = 1
