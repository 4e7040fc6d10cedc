WITH spans AS (
  SELECT studyid, trtsdt, greatest(trtsdt, trtedt) AS last_day
  FROM ${subjects} WHERE trtsdt IS NOT NULL
), calendar AS (
  SELECT studyid, first_day + unnest(range(last_day - first_day + 1))::INT AS on_date
  FROM (SELECT studyid, min(trtsdt) AS first_day, max(last_day) AS last_day FROM spans GROUP BY ALL)
)
SELECT studyid, on_date, count(*) FILTER (trtsdt = on_date) AS n_started,
  count(*) FILTER (trtsdt <= on_date) AS n_started_total,
  count(*) FILTER (on_date BETWEEN trtsdt AND last_day) AS n_on_treatment
FROM calendar JOIN spans USING (studyid) GROUP BY ALL
