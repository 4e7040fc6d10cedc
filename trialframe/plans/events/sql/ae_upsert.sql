SELECT usubjid, aeseq, rec_no, studyid, aeterm, aedecod, aebodsys, aesev, aeser, aerel, aeout,
  aestdtc, aeendtc, loaded_at, min(loaded_at) OVER (PARTITION BY usubjid, aeseq) AS first_loaded_at,
  count(*) OVER (PARTITION BY usubjid, aeseq) AS n_received
FROM ${ae} WHERE usubjid <> '' AND aeseq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY usubjid, aeseq ORDER BY loaded_at DESC, rec_no DESC) = 1
