-- The treated subjects, the days that they were followed, and whether they dropped out.
SELECT s.*, (coalesce(eosdt, trtedt) - trtsdt + 1)::INT AS day_no,
  eosdt IS NOT NULL AND eosstt = 'DISCONTINUED' AS dropout
FROM ${subjects} s LEFT JOIN ${final_events} f USING (usubjid)
WHERE day_no >= 1 AND actarm IS NOT NULL
