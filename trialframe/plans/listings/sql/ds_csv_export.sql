SELECT rec_no, nullif(studyid, '') AS studyid, nullif(domain, '') AS domain,
  nullif(usubjid, '') AS usubjid, dsseq, nullif(dsgrpid, '') AS dsgrpid, nullif(dscat, '') AS dscat,
  nullif(dsterm, '') AS dsterm, nullif(dsdecod, '') AS dsdecod, nullif(dsstdtc, '')
    AS dsstdtc, eosdt
FROM ${ds}
