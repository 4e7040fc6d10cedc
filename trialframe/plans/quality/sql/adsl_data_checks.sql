WITH checked AS ${adsl_minimal}, cells AS (
  FROM (SELECT COLUMNS(*)::VARCHAR FROM checked)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), numbers AS (
  SELECT 'age' AS column_name, age AS x FROM checked
  UNION ALL SELECT 'trtsdt', trtsdt - DATE '1970-01-01' FROM checked
  UNION ALL SELECT 'trtedt', trtedt - DATE '1970-01-01' FROM checked
), summaries AS (
  SELECT column_name, count(x)::DOUBLE AS count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min, quantile_cont(x, 0.25) AS q1, median(x) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max
  FROM (VALUES ('age'), ('trtsdt'), ('trtedt')) measured(column_name)
  LEFT JOIN numbers USING (column_name) GROUP BY column_name
), sizes AS (
  SELECT listed.column_name, count(cells.column_name) AS "rows",
    count(cells.column_name) - count(cell) AS "nulls"
  FROM unnest(['studyid', 'usubjid', 'subjid', 'ageu', 'age', 'sex', 'race', 'trtsdt', 'trtedt'])
    listed(column_name)
  LEFT JOIN cells ON cells.column_name = listed.column_name GROUP BY listed.column_name
)
SELECT column_name, statistic, '' AS category, stat_value
FROM summaries UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (COLUMNS(* EXCLUDE column_name)))
WHERE statistic <> 'std' OR column_name = 'age'
UNION ALL
SELECT column_name, statistic, '', stat_value
FROM sizes UNPIVOT (stat_value FOR statistic IN ("rows", "nulls"))
UNION ALL
SELECT column_name, 'frequency', cell, count(*)
FROM cells WHERE column_name IN ('sex', 'race') AND cell IS NOT NULL GROUP BY ALL
