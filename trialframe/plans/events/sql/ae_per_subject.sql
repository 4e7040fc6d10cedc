WITH loads AS (
  SELECT actarm, (SELECT count(*) FROM sdtm_ae e WHERE e.usubjid = s.usubjid) AS n_events
  FROM ${subjects} s WHERE actarm IS NOT NULL
)
SELECT DISTINCT actarm, n_events, count(*) OVER (PARTITION BY actarm, n_events) AS n_subjects,
  100 * cume_dist() OVER (PARTITION BY actarm ORDER BY n_events DESC) AS pct_at_least
FROM loads
