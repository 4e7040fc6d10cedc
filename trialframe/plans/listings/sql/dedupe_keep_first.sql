SELECT rec_no, studyid, usubjid, exseq, extrt, exdose, exdosu, exstdtc, exendtc,
  count(*) OVER (PARTITION BY usubjid, exseq) - 1 AS n_dropped
FROM ${ex} QUALIFY rec_no = min(rec_no) OVER (PARTITION BY usubjid, exseq)
