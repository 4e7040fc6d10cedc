SELECT usubjid, studyid, siteid,
  row_number() OVER (PARTITION BY studyid, siteid ORDER BY sha256('review-1:' || usubjid))::INT
    AS draw_no,
  count(*) OVER (PARTITION BY studyid, siteid) AS n_stratum
FROM ${subjects} QUALIFY draw_no <= ceil(n_stratum / 10)
