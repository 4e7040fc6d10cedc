WITH adsl AS ${adsl_build}, levels AS (
  SELECT 'arm' AS row_kind, coalesce(studyid, '') AS study, coalesce(trt01p, '') AS arm, * FROM adsl
  UNION ALL SELECT 'study', coalesce(studyid, ''), '', * FROM adsl
  UNION ALL SELECT 'all', '', '', * FROM adsl
)
SELECT row_kind, study AS studyid, arm, count(*) AS n_subjects,
  count(*) FILTER (fasfl = 'Y') AS n_fas, count(*) FILTER (saffl = 'Y') AS n_saf,
  count(*) FILTER (ittfl = 'Y') AS n_itt, count(*) FILTER (efffl = 'Y') AS n_eff,
  count(*) FILTER (compfl8 = 'Y') AS n_comp8, count(*) FILTER (compfl16 = 'Y') AS n_comp16,
  count(*) FILTER (compfl24 = 'Y') AS n_comp24
FROM levels GROUP BY row_kind, study, arm
