WITH qualifiers AS (
  FROM ${supp} WHERE code = 'DS' AND rdomain = 'DS' AND idvar IN ('DSSEQ', 'DSGRPID')
), reaching AS (
  SELECT d.rec_no, q.rec_no AS position, idvar, qnam, qval,
    idvar = (SELECT arg_min(idvar, rec_no) FROM qualifiers) AS by_first_key
  FROM sdtm_ds d JOIN qualifiers q USING (usubjid)
  WHERE CASE idvar WHEN 'DSSEQ' THEN dsseq = key_number ELSE dsgrpid = idvarval END
    AND qval IS NOT NULL
)
SELECT rec_no, usubjid, dsseq, dsgrpid,
  arg_min(qval, position) FILTER (qnam = 'CRITNUM' AND idvar = 'DSSEQ') AS critnum,
  arg_min(qval, position) FILTER (qnam = 'DSNOTE' AND idvar = 'DSSEQ') AS dsnote,
  arg_min(qval, position) FILTER (qnam = 'SIGNROLE' AND idvar = 'DSGRPID') AS signrole,
  arg_min(qval, position) FILTER (qnam = 'VERIFIED' AND by_first_key) AS verified_x,
  arg_min(qval, position) FILTER (qnam = 'VERIFIED' AND NOT by_first_key) AS verified_y
FROM ${ds} LEFT JOIN reaching USING (rec_no) GROUP BY ALL
