WITH interim AS (
  WITH sdtm_dm AS (SELECT * FROM main.sdtm_dm WHERE loaded_at < '2021-01-01'),
    sdtm_suppdm AS (SELECT * FROM main.sdtm_suppdm WHERE loaded_at < '2021-01-01'),
    sdtm_ex AS (SELECT * FROM main.sdtm_ex WHERE loaded_at < '2021-01-01'),
    sdtm_ds AS (SELECT * FROM main.sdtm_ds WHERE loaded_at < '2021-01-01')
  SELECT COLUMNS(*)::VARCHAR FROM ${adsl_build}
), latest AS (
  SELECT COLUMNS(*)::VARCHAR FROM ${adsl_build}
), old_cells AS (
  FROM interim UNPIVOT INCLUDE NULLS (old_value FOR variable_name IN (COLUMNS(* EXCLUDE usubjid)))
), new_cells AS (
  FROM latest UNPIVOT INCLUDE NULLS (new_value FOR variable_name IN (COLUMNS(* EXCLUDE usubjid)))
)
SELECT usubjid, 'changed' AS change_kind, variable_name, old_value, new_value
FROM old_cells JOIN new_cells USING (usubjid, variable_name)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL SELECT usubjid, 'added', '', NULL, NULL FROM latest ANTI JOIN interim USING (usubjid)
UNION ALL SELECT usubjid, 'removed', '', NULL, NULL FROM interim ANTI JOIN latest USING (usubjid)
