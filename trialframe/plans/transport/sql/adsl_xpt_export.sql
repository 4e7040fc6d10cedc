WITH fitting AS (
  FROM ${adsl_build}
  WHERE studyid <> '' AND coalesce(strlen(COLUMNS(*)::VARCHAR), 0) <= 200
    AND coalesce(abs(age), 0) < 16.0 ** 63
)
SELECT * FROM fitting WHERE false
UNION ALL BY NAME
SELECT rtrim(coalesce(COLUMNS(* EXCLUDE (age, trtsdt, trtedt, trt01pn, trt01an, eosdt)), ''), ' '),
  age, trtsdt, trtedt, trt01pn, trt01an, eosdt
FROM fitting
