WITH carried AS (
  SELECT paramcd, week, studyid, trta, base, chg, avisitn < week AS is_carried
  FROM ${adlb_build} a JOIN ${subjects} s USING (usubjid)
  JOIN (VALUES (8), (16), (24)) weeks(week) ON avisitn <= week
  WHERE anl01fl = 'Y' AND isfinite(chg) AND studyid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY usubjid, paramcd, week ORDER BY avisitn DESC) = 1
), centred AS (
  SELECT paramcd, week, actarm, studyid, is_carried, trta = actarm AS is_active,
    (trta = actarm)::INT - avg((trta = actarm)::INT) OVER study AS x,
    base - avg(base) OVER study AS b,
    chg - avg(chg) OVER study AS y,
    min(base) OVER cell < max(base) OVER cell AS base_varies
  FROM carried
  JOIN (VALUES ('Xanomeline High Dose'), ('Xanomeline Low Dose')) arms(actarm)
    ON trta IN (actarm, 'Placebo')
  WINDOW study AS (PARTITION BY paramcd, week, actarm, studyid),
    cell AS (PARTITION BY paramcd, week, actarm, studyid, trta)
  QUALIFY count(DISTINCT trta) OVER study = 2
), adjusted AS (
  SELECT * REPLACE (
    x - b * regr_slope(x, b) OVER model AS x, y - b * regr_slope(y, b) OVER model AS y
  )
  FROM centred WINDOW model AS (PARTITION BY paramcd, week, actarm)
), fitted AS (
  SELECT paramcd, week, actarm,
    count(*) FILTER (is_active) AS n_active, count(*) FILTER (NOT is_active) AS n_placebo,
    count(*) FILTER (is_carried) AS n_carried, count(DISTINCT studyid) AS n_studies,
    n_active + n_placebo - n_studies - 2 AS freedom,
    CASE WHEN freedom >= 1 AND bool_or(base_varies) THEN sum(x * y) / sum(x * x) END AS effect,
    sum(y * y) / sum(x * x) AS spread
  FROM adjusted GROUP BY paramcd, week, actarm
)
SELECT * EXCLUDE (freedom, spread), sqrt(abs(spread - effect * effect) / freedom) AS std_error
FROM fitted
