WITH entries AS (
  SELECT usubjid, 'EX' AS domain_code, 1 AS precedence, rec_no, start_date AS on_date,
    extrt AS description FROM ${ex}
  UNION ALL SELECT usubjid, 'AE', 2, rec_no, astdt, aedecod FROM ${ae}
  UNION ALL SELECT usubjid, 'DS', 3, rec_no, eosdt, dsdecod FROM ${ds}
), doses AS (
  SELECT usubjid, min(on_date) AS first_dose FROM entries WHERE domain_code = 'EX' GROUP BY usubjid
)
SELECT usubjid, row_number() OVER history AS entry_no, domain_code, rec_no, on_date, description,
  (on_date - first_dose + (on_date >= first_dose)::INT)::INT AS study_day,
  (on_date - lag(on_date) OVER history)::INT AS days_since_previous
FROM entries LEFT JOIN doses USING (usubjid) WHERE usubjid <> ''
WINDOW history AS (PARTITION BY usubjid ORDER BY on_date NULLS LAST, precedence, rec_no)
