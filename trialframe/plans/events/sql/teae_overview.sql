SELECT s.studyid, s.actarm, count(DISTINCT s.usubjid) AS n_treated,
  count(DISTINCT e.usubjid) AS n_any,
  count(DISTINCT e.usubjid) FILTER (aeser = 'Y') AS n_serious,
  count(DISTINCT e.usubjid) FILTER (aesev = 'SEVERE') AS n_severe,
  count(DISTINCT e.usubjid) FILTER (aerel IN ('POSSIBLE', 'PROBABLE')) AS n_related,
  count(DISTINCT e.usubjid) FILTER (aeout = 'FATAL') AS n_fatal,
  count(DISTINCT e.usubjid) FILTER (aeser = 'Y' AND aerel IN ('POSSIBLE', 'PROBABLE'))
    AS n_serious_related
FROM ${subjects} s LEFT JOIN ${emergent_events} e ON e.usubjid = s.usubjid
WHERE s.trtsdt IS NOT NULL AND s.studyid IS NOT NULL AND s.actarm IS NOT NULL GROUP BY ALL
