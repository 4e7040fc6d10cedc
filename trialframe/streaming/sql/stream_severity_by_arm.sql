SELECT s.studyid, actarm, aesev, count(*) AS n, max(e.loaded_at) AS last_loaded_at
FROM sdtm_ae e JOIN ${subjects} s USING (usubjid)
WHERE s.studyid IS NOT NULL AND actarm IS NOT NULL AND aesev IS NOT NULL GROUP BY ALL
