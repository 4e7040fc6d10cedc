WITH treated AS (
  SELECT studyid, siteid, EXISTS (FROM sdtm_ae e WHERE e.usubjid = s.usubjid) AS reports
  FROM ${subjects} s WHERE trtsdt IS NOT NULL AND studyid IS NOT NULL AND siteid IS NOT NULL
), sites AS (
  SELECT studyid, siteid, count(*) AS n_subjects, count(*) FILTER (reports) AS n_reporting,
    (SELECT count(*) FILTER (o.reports) / nullif(count(*), 0) FROM treated o
      WHERE o.studyid = t.studyid AND o.siteid <> t.siteid) AS other_share
  FROM treated t GROUP BY studyid, siteid
)
SELECT *,
  CASE WHEN other_share IN (0, 1) THEN NULL WHEN n_reporting / n_subjects = other_share THEN 0
    ELSE (n_reporting - n_subjects * other_share)
      / sqrt(n_subjects * other_share * (1 - other_share)) END AS z_score,
  coalesce(z_score < -2.58, false) AS flagged
FROM sites
