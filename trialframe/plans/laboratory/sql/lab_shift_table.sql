WITH tested AS (
  SELECT trta AS actarm, paramcd AS lbtestcd, coalesce(bnrind, 'MISSING') AS baseline_range,
    CASE WHEN bool_or(ady > 1 AND anrind = 'LOW') AND bool_or(ady > 1 AND anrind = 'HIGH') THEN 'BOTH'
      WHEN bool_or(ady > 1 AND anrind = 'LOW') THEN 'LOW'
      WHEN bool_or(ady > 1 AND anrind = 'HIGH') THEN 'HIGH'
      WHEN bool_or(ady > 1 AND anrind = 'NORMAL') THEN 'NORMAL'
      ELSE 'MISSING' END AS worst_range
  FROM ${adlb_build} WHERE trta IS NOT NULL AND aval IS NOT NULL AND ady IS NOT NULL
  GROUP BY usubjid, trta, paramcd, bnrind
), counted AS (
  SELECT *, count(*) AS n_subjects FROM tested GROUP BY ALL
), totalled AS (
  SELECT *, (sum(n_subjects) OVER (PARTITION BY actarm, lbtestcd))::BIGINT AS n_tested FROM counted
)
SELECT *, 100 * n_subjects / n_tested AS pct FROM totalled
