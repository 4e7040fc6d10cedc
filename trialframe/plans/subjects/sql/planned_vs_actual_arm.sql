SELECT studyid, arm, actarm, count(*) AS n,
  100 * count(*) / sum(count(*)) OVER (PARTITION BY studyid, arm) AS pct, arm <> actarm AS differs
FROM ${subjects} WHERE studyid IS NOT NULL AND arm IS NOT NULL AND actarm IS NOT NULL
GROUP BY studyid, arm, actarm
