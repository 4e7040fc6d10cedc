SELECT d.rec_no, d.usubjid,
  arg_min(qval, q.rec_no) FILTER (qnam = 'COMPLT16') AS complt16,
  arg_min(qval, q.rec_no) FILTER (qnam = 'COMPLT24') AS complt24,
  arg_min(qval, q.rec_no) FILTER (qnam = 'COMPLT8') AS complt8,
  arg_min(qval, q.rec_no) FILTER (qnam = 'EFFICACY') AS efficacy,
  arg_min(qval, q.rec_no) FILTER (qnam = 'ITT') AS itt,
  arg_min(qval, q.rec_no) FILTER (qnam = 'PREVSUBJ') AS prevsubj,
  arg_min(qval, q.rec_no) FILTER (qnam = 'RACEOTH') AS raceoth,
  arg_min(qval, q.rec_no) FILTER (qnam = 'SAFETY') AS safety
FROM sdtm_dm d
LEFT JOIN (FROM sdtm_suppdm WHERE rdomain = 'DM' AND qval IS NOT NULL) q ON q.usubjid = d.usubjid
GROUP BY ALL
