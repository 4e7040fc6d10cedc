WITH measures AS (
  SELECT studyid, actarm, dosed_days::DOUBLE AS dosed_days, total_dose, mean_daily_dose
  FROM ${subjects} JOIN ${exposure_summary} USING (usubjid)
  WHERE studyid IS NOT NULL AND actarm IS NOT NULL
)
SELECT studyid, actarm, variable_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
  min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
  quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM measures UNPIVOT (x FOR variable_name IN (dosed_days, total_dose, mean_daily_dose))
GROUP BY ALL
