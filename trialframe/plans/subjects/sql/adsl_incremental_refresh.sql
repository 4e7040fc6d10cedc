WITH after_first AS (
  WITH sdtm_dm AS (SELECT * FROM main.sdtm_dm WHERE loaded_at < '2019-01-01'),
    sdtm_suppdm AS (SELECT * FROM main.sdtm_suppdm WHERE loaded_at < '2019-01-01'),
    sdtm_ex AS (SELECT * FROM main.sdtm_ex WHERE loaded_at < '2019-01-01'),
    sdtm_ds AS (SELECT * FROM main.sdtm_ds WHERE loaded_at < '2019-01-01')
  SELECT * FROM ${adsl_build}
), after_second AS (
  WITH sdtm_dm AS (SELECT * FROM main.sdtm_dm WHERE loaded_at < '2022-01-01'),
    sdtm_suppdm AS (SELECT * FROM main.sdtm_suppdm WHERE loaded_at < '2022-01-01'),
    sdtm_ex AS (SELECT * FROM main.sdtm_ex WHERE loaded_at < '2022-01-01'),
    sdtm_ds AS (SELECT * FROM main.sdtm_ds WHERE loaded_at < '2022-01-01')
  SELECT * FROM ${adsl_build}
)
SELECT c.*,
  CASE WHEN c IS DISTINCT FROM b THEN 3 WHEN b IS DISTINCT FROM a THEN 2 ELSE 1 END AS last_changed
FROM ${adsl_build} c
LEFT JOIN after_second b ON b.usubjid = c.usubjid
LEFT JOIN after_first a ON a.usubjid = c.usubjid
