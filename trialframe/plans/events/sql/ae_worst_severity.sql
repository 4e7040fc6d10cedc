WITH worst AS (
  SELECT actarm, aedecod, usubjid, max(list_position(['MILD', 'MODERATE', 'SEVERE'], aesev))
    AS grade
  FROM ${emergent_events} WHERE aedecod <> '' AND actarm IS NOT NULL GROUP BY ALL
)
SELECT actarm, aedecod, count(*) AS n_subjects, count(*) FILTER (grade = 1) AS n_mild,
  count(*) FILTER (grade = 2) AS n_moderate, count(*) FILTER (grade = 3) AS n_severe,
  count(*) FILTER (grade IS NULL) AS n_unknown
FROM worst GROUP BY ALL
