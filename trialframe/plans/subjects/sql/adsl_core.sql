SELECT studyid, usubjid, subjid, ageu, age, agegrp1, sex, race, trtsdt, trtedt,
  arm AS trt01p, actarm AS trt01a, CASE WHEN trtsdt IS NULL THEN 'N' ELSE 'Y' END AS fasfl
FROM ${subjects}
