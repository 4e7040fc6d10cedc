SELECT d.rec_no AS ds_rec_no, e.rec_no AS ae_rec_no, usubjid, dsdecod, eosdt AS exit_date, aedecod,
  (eosdt - astdt)::INT AS days_before
FROM ${ds} d JOIN ${ae} e USING (usubjid)
WHERE usubjid <> '' AND dscat = 'DISPOSITION EVENT' AND dsdecod IN ('ADVERSE EVENT', 'DEATH')
  AND eosdt - astdt BETWEEN 0 AND 30
