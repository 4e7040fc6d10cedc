SELECT aebodsys, aesev, count(*) AS n_records, count(DISTINCT usubjid) AS n_subjects
FROM sdtm_ae WHERE aebodsys IS NOT NULL AND aesev IS NOT NULL GROUP BY ALL
