WITH qualifiers AS (FROM ${supp} WHERE code = 'AE' AND rdomain = 'AE' AND qval IS NOT NULL)
SELECT rec_no, usubjid, aeseq, aedecod,
  (SELECT arg_min(qval, q.rec_no) FROM qualifiers q WHERE q.usubjid = e.usubjid
    AND key_column = 'AESEQ' AND key_number = e.aeseq AND qnam = 'AESI') AS aesi,
  (SELECT arg_min(qval, q.rec_no) FROM qualifiers q WHERE q.usubjid = e.usubjid
    AND key_column = 'AESEQ' AND key_number = e.aeseq AND qnam = 'AESOURCE') AS aesource,
  (SELECT arg_min(qval, q.rec_no) FROM qualifiers q WHERE q.usubjid = e.usubjid
    AND key_column = '' AND qnam = 'AEREVIEW') AS aereview
FROM ${ae} e
