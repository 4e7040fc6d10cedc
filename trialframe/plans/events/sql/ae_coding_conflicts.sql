WITH codings AS (
  SELECT studyid,
    translate(trim(aeterm, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
      AS wording,
    aedecod, count(*) AS n_records, min(rec_no) AS first_rec_no
  FROM sdtm_ae WHERE studyid IS NOT NULL AND wording <> '' AND aedecod <> '' GROUP BY ALL
)
SELECT *, first(aedecod) OVER by_use AS usual_term, first(n_records) OVER by_use AS n_usual
FROM codings WINDOW by_use AS (PARTITION BY studyid, wording ORDER BY n_records DESC, first_rec_no)
QUALIFY aedecod <> usual_term
