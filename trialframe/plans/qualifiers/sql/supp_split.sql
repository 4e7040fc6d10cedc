WITH records AS (
  FROM ${ae} WHERE usubjid <> '' AND aeseq BETWEEN 0 AND 1e15 AND aeseq = floor(aeseq)
  QUALIFY row_number() OVER (PARTITION BY usubjid, aeseq ORDER BY rec_no) = 1
)
SELECT studyid, 'AE' AS rdomain, usubjid, 'AESEQ' AS idvar, aeseq::BIGINT::VARCHAR AS idvarval,
  upper(moved) AS qnam, qval
FROM records UNPIVOT (qval FOR moved IN (aerel, aeout)) WHERE qval <> ''
