SELECT * FROM (
  SELECT usubjid, age, trtedt, agegrp1,
    CASE WHEN age >= 75 THEN '75+' WHEN age >= 65 THEN '65-74' WHEN age >= 0 THEN '<65'
      END AS agegrp1_new,
    eotstt,
    CASE WHEN compfl24 = 'Y' THEN 'COMPLETED'
      WHEN regexp_matches(dcsreas, '[^ \t\n\v\f\r]') THEN 'DISCONTINUED'
      ELSE 'ONGOING' END AS eotstt_new,
    dctreas,
    CASE WHEN eotstt_new = 'DISCONTINUED' THEN dcsreas ELSE '' END AS dctreas_new
  FROM ${adsl_build}
)
WHERE agegrp1 IS DISTINCT FROM agegrp1_new OR eotstt <> eotstt_new OR dctreas <> dctreas_new
