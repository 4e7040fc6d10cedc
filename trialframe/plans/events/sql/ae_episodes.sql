WITH spans AS (
  SELECT rec_no, usubjid, aedecod, aesev, astdt, greatest(astdt, aendt) AS last_day
  FROM ${ae} WHERE astdt IS NOT NULL AND usubjid <> '' AND aedecod <> ''
), openings AS (
  SELECT DISTINCT usubjid, aedecod, astdt AS opening FROM spans s
  WHERE NOT EXISTS (
    FROM spans o WHERE o.usubjid = s.usubjid AND o.aedecod = s.aedecod
      AND s.astdt - 1 BETWEEN o.astdt AND o.last_day
  )
), numbered AS (
  SELECT s.*, count(*)::INT AS episode_no
  FROM spans s JOIN openings USING (usubjid, aedecod) WHERE opening <= astdt GROUP BY ALL
)
SELECT usubjid, aedecod, episode_no, min(astdt) AS start_date, max(last_day) AS end_date,
  count(*) AS n_records, max(aesev) FILTER (aesev IN ('MILD', 'MODERATE', 'SEVERE')) AS worst_aesev
FROM numbered GROUP BY ALL
