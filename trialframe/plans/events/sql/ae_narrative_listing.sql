SELECT * EXCLUDE (domain, loaded_at, astdt, aendt) FROM ${ae}
WHERE usubjid <> '' AND usubjid IN (
  SELECT usubjid FROM sdtm_ae WHERE aeser = 'Y' OR aeout = 'FATAL'
  UNION SELECT usubjid FROM sdtm_ds
  WHERE dscat = 'DISPOSITION EVENT' AND dsdecod IN ('ADVERSE EVENT', 'DEATH')
)
