WITH events AS (
  SELECT actarm, usubjid, aeseq, coalesce(nullif(aebodsys, ''), 'UNCODED') AS body_system,
    coalesce(nullif(aedecod, ''), 'UNCODED') AS term
  FROM ${emergent_events}
), levels AS (
  SELECT *, 'term' AS row_kind, body_system AS aebodsys, term AS aedecod FROM events
  UNION ALL SELECT *, 'system', body_system, '' FROM events
  UNION ALL SELECT *, 'any', '', '' FROM events
), arms AS (
  SELECT actarm, count(trtsdt) AS n_treated FROM ${subjects} GROUP BY actarm
)
SELECT actarm, row_kind, aebodsys, aedecod, count(DISTINCT usubjid) AS n_subjects,
  count(DISTINCT (usubjid, aeseq)) AS n_events, n_treated, 100 * n_subjects / n_treated AS pct
FROM levels JOIN arms USING (actarm) GROUP BY actarm, row_kind, aebodsys, aedecod, n_treated
