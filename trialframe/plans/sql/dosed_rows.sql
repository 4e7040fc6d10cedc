-- Every demographics row with its age band and its subject's first and last dose.
SELECT d.*, x.trtsdt, x.trtedt,
  CASE WHEN age > 75 THEN '75+' WHEN age > 65 THEN '65-74' WHEN age >= 0 THEN '<65' END AS agegrp1
FROM ${dm} d
LEFT JOIN (
  SELECT usubjid, min(start_date) AS trtsdt, max(end_date) AS trtedt FROM ${ex} GROUP BY usubjid
) x USING (usubjid)
