WITH onsets AS (
  SELECT actarm, aedecod, usubjid, min(astdt) AS onset
  FROM ${emergent_events} WHERE aedecod <> '' AND astdt <= trtedt GROUP BY ALL
)
SELECT actarm, aedecod, count(onset) AS n_subjects,
  sum(coalesce(onset, trtedt) - trtsdt + 1)::BIGINT AS days_at_risk,
  36525 * n_subjects / days_at_risk AS rate
FROM (SELECT DISTINCT actarm, aedecod FROM onsets)
JOIN ${subjects} USING (actarm) LEFT JOIN onsets USING (actarm, aedecod, usubjid)
WHERE trtedt >= trtsdt GROUP BY actarm, aedecod
