WITH members AS (
  SELECT *, CASE WHEN ageu = 'YEARS' THEN age END AS age_in_years,
    count(*) OVER (PARTITION BY studyid, arm) AS n_subjects
  FROM ${subjects} WHERE studyid IS NOT NULL AND arm IS NOT NULL
), categories AS (
  SELECT *, 'sex' AS variable_name, sex AS category FROM members
  UNION ALL SELECT *, 'race', race FROM members
)
SELECT studyid, arm, 'age' AS variable_name, '' AS category, n_subjects, count(age_in_years) AS n,
  100 * n / n_subjects AS pct, avg(age_in_years) AS mean, stddev_samp(age_in_years) AS std,
  median(age_in_years) AS median, min(age_in_years) AS min_value, max(age_in_years) AS max_value
FROM members GROUP BY studyid, arm, n_subjects
UNION ALL
SELECT studyid, arm, variable_name, coalesce(nullif(category, ''), 'MISSING'), n_subjects,
  count(*), 100 * count(*) / n_subjects, NULL, NULL, NULL, NULL, NULL
FROM categories GROUP BY 1, 2, 3, 4, 5
