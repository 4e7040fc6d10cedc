SELECT e.rec_no AS rec_no_x, e.studyid AS studyid_x, e.domain AS domain_x, e.usubjid, aeseq, aeterm,
  aedecod, aebodsys, aesev, aeser, aerel, aeout, aestdtc, aeendtc,
  d.rec_no AS rec_no_y, d.studyid AS studyid_y, d.domain AS domain_y, subjid, siteid, age, ageu,
  sex, race, arm, actarm, dmdtc
FROM ${ae} e LEFT JOIN ${dm} d ON d.usubjid = e.usubjid
