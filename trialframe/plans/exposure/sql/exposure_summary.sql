SELECT usubjid, min(dosed_on) AS first_day, max(dosed_on) AS last_day, count(*) AS dosed_days,
  sum(dose) AS total_dose, avg(dose) AS mean_daily_dose
FROM ${dosed_days} GROUP BY usubjid
