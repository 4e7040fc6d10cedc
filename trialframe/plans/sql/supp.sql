-- All qualifiers, with the key column ('' for the whole subject) and the key as a number.
SELECT *,
  CASE WHEN regexp_matches(idvar, '[^ \t\n\v\f\r]') THEN idvar ELSE '' END AS key_column,
  CASE WHEN regexp_full_match(idvarval, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    THEN try_cast(idvarval AS DOUBLE) END AS key_number
FROM (
  SELECT 'sdtm_suppdm' AS table_name, 'DM' AS code, * FROM sdtm_suppdm
  UNION ALL SELECT 'sdtm_suppds', 'DS', * FROM sdtm_suppds
  UNION ALL SELECT 'sdtm_suppae', 'AE', * FROM sdtm_suppae
)
