-- One row per subject and day with a dose.
SELECT usubjid, dosed_on, arg_max(coalesce(exdose, 0), rec_no) AS dose
FROM (
  SELECT *, start_date + unnest(range(end_date - start_date + 1))::INT AS dosed_on
  FROM ${ex} WHERE usubjid <> '' AND start_date <= end_date
)
GROUP BY usubjid, dosed_on
