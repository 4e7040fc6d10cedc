WITH arms AS (
  SELECT studyid, actarm, count(*) AS n FROM ${subjects} WHERE trtsdt IS NOT NULL GROUP BY ALL
), strata AS (
  SELECT studyid, active.actarm, active.n AS n1, control.n AS n0, active.n + control.n AS n
  FROM arms active JOIN arms control USING (studyid)
  WHERE active.actarm IN ('Xanomeline High Dose', 'Xanomeline Low Dose')
    AND control.actarm = 'Placebo'
), cells AS (
  SELECT t.*, aedecod, count(DISTINCT usubjid) FILTER (e.actarm = t.actarm) AS a,
    count(DISTINCT usubjid) FILTER (e.actarm = 'Placebo') AS c
  FROM strata t JOIN ${emergent_events} e USING (studyid) WHERE aedecod <> '' GROUP BY ALL
), sums AS (
  SELECT actarm, aedecod, sum(a)::BIGINT AS n_active, sum(c)::BIGINT AS n_placebo,
    sum(a * n0 / n) AS r, sum(c * n1 / n) AS s, sum((n1 * n0 * (a + c) - a * c * n) / (n * n)) AS p
  FROM cells GROUP BY ALL
)
SELECT actarm, aedecod, n_active, n_placebo, r / nullif(s, 0) AS risk_ratio,
  risk_ratio / exp(1.96 * sqrt(p / nullif(r * s, 0))) AS ci_low,
  risk_ratio * exp(1.96 * sqrt(p / nullif(r * s, 0))) AS ci_high
FROM sums WHERE n_active + n_placebo > 0
