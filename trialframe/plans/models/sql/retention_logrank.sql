WITH followed AS ${follow_up}, comparisons AS (
  SELECT DISTINCT studyid, actarm AS active_arm FROM followed
  WHERE actarm IN ('Xanomeline High Dose', 'Xanomeline Low Dose')
    AND studyid IN (SELECT studyid FROM followed WHERE actarm = 'Placebo')
), members AS (
  SELECT studyid, active_arm, actarm = active_arm AS active, day_no, dropout
  FROM followed JOIN comparisons USING (studyid) WHERE actarm IN (active_arm, 'Placebo')
), days AS (
  SELECT studyid, active_arm, t.day_no, count(*) AS n, count(*) FILTER (active) AS n1,
    count(*) FILTER (dropout AND m.day_no = t.day_no) AS d,
    count(*) FILTER (dropout AND m.day_no = t.day_no AND active) AS d1
  FROM (SELECT DISTINCT studyid, active_arm, day_no FROM members) t
  JOIN members m USING (studyid, active_arm) WHERE m.day_no >= t.day_no GROUP BY ALL
), sums AS (
  SELECT studyid, active_arm AS actarm, sum(d1)::BIGINT AS observed, sum(d * n1 / n) AS expected,
    sum(CASE n WHEN 1 THEN 0 ELSE d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1) END) AS variance
  FROM days GROUP BY ALL
)
SELECT *, CASE WHEN variance = 0 THEN NULL WHEN (observed - expected) ** 2 / variance < 1e-12 THEN 0
  ELSE (observed - expected) ** 2 / variance END AS chi_square
FROM sums
