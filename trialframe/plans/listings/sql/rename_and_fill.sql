SELECT rec_no, usubjid, sex, coalesce(race, 'UNKNOWN') AS race,
  coalesce(d.arm, 'UNKNOWN') AS trt01p, coalesce(actarm, 'UNKNOWN') AS arm
FROM sdtm_dm d
