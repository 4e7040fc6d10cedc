WITH records AS (
  SELECT 'sdtm_ae' AS table_name, rec_no, usubjid, nullif(usubjid, '') AS subject,
    aestdtc AS start_text, astdt AS start_date, aendt AS end_date, aeout FROM ${ae}
  UNION ALL SELECT 'sdtm_ex', rec_no, usubjid, nullif(usubjid, ''), exstdtc, start_date, end_date,
    NULL FROM ${ex}
  UNION ALL SELECT 'sdtm_ds', rec_no, usubjid, nullif(usubjid, ''), dsstdtc, eosdt, NULL, NULL
    FROM ${ds}
), deaths AS (
  SELECT usubjid, eosdt FROM ${ds} WHERE dsdecod = 'DEATH'
), judged AS (
  SELECT table_name, rec_no, usubjid,
    NOT EXISTS (FROM sdtm_dm d WHERE d.usubjid = subject) AS unknown_subject,
    start_text <> '' AND start_date IS NULL AS no_start_date,
    end_date < start_date AS ends_before_start,
    table_name <> 'sdtm_ds'
      AND EXISTS (FROM deaths d WHERE d.usubjid = subject AND eosdt < start_date) AS after_death,
    table_name = 'sdtm_ex'
      AND EXISTS (FROM sdtm_dm d WHERE d.usubjid = subject AND arm = 'Screen Failure')
      AS dosed_screen_failure,
    aeout = 'FATAL' AND NOT EXISTS (FROM deaths d WHERE d.usubjid = subject) AS fatal_without_death
  FROM records
)
SELECT table_name, rec_no, usubjid, rule_name
FROM judged UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, rec_no, usubjid))))
WHERE broken
