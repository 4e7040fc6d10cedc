SELECT studyid, variable_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
  min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
  quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (
  SELECT studyid, 'age' AS variable_name, age AS x FROM ${dm}
  UNION ALL SELECT studyid, 'exdose', exdose FROM ${ex}
)
WHERE studyid IS NOT NULL GROUP BY ALL
