WITH members AS (
  SELECT usubjid, variable_name, category,
    count(*) OVER (PARTITION BY variable_name, category) AS n_subgroup
  FROM ${subjects} UNPIVOT (category FOR variable_name IN (sex, race, agegrp1))
), counts AS (
  SELECT variable_name, category, aedecod, n_subgroup, count(DISTINCT usubjid) AS n_subjects
  FROM members JOIN sdtm_ae USING (usubjid) WHERE aedecod <> '' GROUP BY ALL
)
SELECT variable_name, category,
  row_number() OVER (PARTITION BY variable_name, category ORDER BY n_subjects DESC, aedecod)::INT
    AS term_rank,
  aedecod, n_subjects, n_subgroup, 100 * n_subjects / n_subgroup AS pct
FROM counts QUALIFY term_rank <= 5
