WITH checked AS (
  SELECT * EXCLUDE (rec_no, loaded_at, start_date, end_date) FROM ${ex}
), filled AS (
  SELECT column_name, "rows", "rows" - n AS "nulls"
  FROM (SELECT count(*) AS "rows" FROM checked),
    (SELECT count(COLUMNS(*)) FROM checked) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
), summaries AS (
  SELECT column_name, count(x)::DOUBLE AS count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min, quantile_cont(x, 0.25) AS q1, median(x) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max
  FROM (VALUES ('exseq'), ('exdose')) measured(column_name)
  LEFT JOIN (FROM checked UNPIVOT (x FOR column_name IN (exseq, exdose))) USING (column_name)
  GROUP BY column_name
)
SELECT column_name, statistic, '' AS category, stat_value
FROM summaries UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (COLUMNS(* EXCLUDE column_name)))
UNION ALL
SELECT column_name, statistic, '', stat_value
FROM filled UNPIVOT (stat_value FOR statistic IN ("rows", "nulls"))
UNION ALL
SELECT column_name, 'frequency', category, count(*)
FROM checked UNPIVOT (category FOR column_name IN (extrt, exdosu)) GROUP BY ALL
