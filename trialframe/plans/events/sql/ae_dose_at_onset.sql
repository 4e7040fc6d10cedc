WITH covering AS (
  SELECT e.rec_no, x.rec_no AS ex_rec_no, extrt, exdose, (astdt - start_date + 1)::INT
    AS interval_day
  FROM ${ae} e JOIN ${ex} x USING (usubjid)
  WHERE usubjid <> '' AND start_date <= astdt AND (end_date >= astdt OR coalesce(exendtc, '') = '')
  QUALIFY row_number() OVER (PARTITION BY e.rec_no ORDER BY start_date DESC, x.rec_no DESC) = 1
)
SELECT rec_no, usubjid, astdt, ex_rec_no, extrt, exdose, interval_day
FROM ${ae} LEFT JOIN covering USING (rec_no)
