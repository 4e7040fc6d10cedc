WITH derived AS (
  SELECT e.rec_no, usubjid, aeseq, aedecod, aesev, actarm AS trta, trtsdt, astdt, aendt,
    (astdt - trtsdt + (astdt >= trtsdt)::INT)::INT AS astdy,
    CASE WHEN aendt >= astdt THEN (aendt - astdt + 1)::INT END AS adurn,
    CASE WHEN astdt >= trtsdt THEN 'Y' ELSE 'N' END AS trtemfl
  FROM ${ae} e JOIN ${subjects} s USING (usubjid)
)
SELECT *,
  CASE row_number() OVER (PARTITION BY usubjid, trtemfl ORDER BY astdt, rec_no)
    WHEN 1 THEN trtemfl ELSE 'N' END AS aoccfl,
  CASE row_number() OVER (PARTITION BY usubjid, aedecod, trtemfl ORDER BY astdt, rec_no)
    WHEN 1 THEN trtemfl ELSE 'N' END AS aoccpfl
FROM derived
