WITH firsts AS (
  SELECT usubjid, qnam, arg_min(qval, rec_no) AS qval
  FROM sdtm_suppdm WHERE rdomain = 'DM' AND qnam IS NOT NULL AND qval IS NOT NULL GROUP BY ALL
), qualifiers AS (
  SELECT usubjid, map(list(qnam), list(qval)) AS sent FROM firsts GROUP BY usubjid
), codes(arm, code) AS (
  VALUES ('Xanomeline High Dose', 1), ('Xanomeline Low Dose', 2), ('Placebo', 3),
    ('Screen Failure', 99)
), flagged AS (
  SELECT s.studyid, s.usubjid, subjid, age, ageu, agegrp1, sex, race, trtsdt, trtedt,
    arm AS trt01p, (SELECT code FROM codes c WHERE c.arm = s.arm) AS trt01pn,
    actarm AS trt01a, (SELECT code FROM codes c WHERE c.arm = s.actarm) AS trt01an,
    CASE WHEN trtsdt IS NULL THEN 'N' ELSE 'Y' END AS fasfl,
    coalesce(sent['SAFETY'], 'N') AS saffl, coalesce(sent['ITT'], 'N') AS ittfl,
    coalesce(sent['EFFICACY'], 'N') AS efffl, coalesce(sent['COMPLT8'], 'N') AS compfl8,
    coalesce(sent['COMPLT16'], 'N') AS compfl16, coalesce(sent['COMPLT24'], 'N') AS compfl24,
    coalesce(f.eosstt, 'ONGOING') AS eosstt, f.eosdt, f.dcsreas
  FROM ${subjects} s LEFT JOIN ${final_events} f USING (usubjid)
  LEFT JOIN qualifiers USING (usubjid)
)
SELECT *,
  CASE WHEN compfl24 = 'Y' THEN 'COMPLETED' WHEN dcsreas IS NOT NULL THEN 'DISCONTINUED'
    ELSE 'ONGOING' END AS eotstt,
  CASE WHEN eotstt = 'DISCONTINUED' THEN dcsreas ELSE '' END AS dctreas
FROM flagged
