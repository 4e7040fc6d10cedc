SELECT usubjid, qnam, count(*) AS n_rows, count(DISTINCT qval) AS n_values,
  arg_min(qval, rec_no) AS kept_value, arg_max(qval, rec_no) AS last_value
FROM sdtm_suppdm WHERE rdomain = 'DM' AND usubjid <> '' AND qnam IS NOT NULL AND qval IS NOT NULL
GROUP BY usubjid, qnam HAVING n_values > 1
