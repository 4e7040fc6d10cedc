WITH ages AS (SELECT age FROM sdtm_dm WHERE isfinite(age)), bounds AS (
  SELECT min(age) - (min(age) = max(age))::INT / 2 AS lo,
    max(age) + (min(age) = max(age))::INT / 2 AS hi
  FROM ages
), bins AS (
  SELECT i::INT AS bin_no, lo + (i - 1) * (hi - lo) / 20 AS bin_lower,
    lo + i * (hi - lo) / 20 AS bin_upper
  FROM bounds, generate_series(1, 20) numbers(i)
)
SELECT bins.*, count(*) FILTER (age >= bin_lower AND (age < bin_upper OR bin_no = 20)) AS n
FROM bins, ages GROUP BY ALL
