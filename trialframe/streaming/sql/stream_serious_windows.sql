SELECT studyid, astdt - days_back::INT AS window_start, count(*) AS n_records,
  count(*) FILTER (aeser = 'Y') AS n_serious,
  count(*) FILTER (aeser = 'Y' AND loaded_at::DATE - astdt > 15) AS n_late_serious
FROM ${ae}, range(28) lookback(days_back)
WHERE studyid IS NOT NULL AND isodow(astdt - days_back::INT) = 1
GROUP BY studyid, window_start HAVING n_serious > 0
