WITH members AS (
  SELECT s.studyid, arm, coalesce(f.eosstt, 'ONGOING') AS eosstt,
    CASE WHEN f.eosstt = 'DISCONTINUED' THEN coalesce(nullif(dsdecod, ''), 'NOT GIVEN') ELSE ''
      END AS reason,
    count(*) OVER (PARTITION BY s.studyid, arm) AS n_subjects
  FROM ${subjects} s LEFT JOIN ${final_events} f USING (usubjid)
  WHERE s.studyid IS NOT NULL AND arm IS NOT NULL
)
SELECT studyid, arm, eosstt, reason, count(*) AS n, n_subjects, 100 * n / n_subjects AS pct
FROM members GROUP BY studyid, arm, eosstt, reason, n_subjects
