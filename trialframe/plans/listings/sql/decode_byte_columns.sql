SELECT rec_no, try(decode(studyid)) AS studyid, try(decode(usubjid)) AS usubjid,
  if(isnan(aeseq), NULL, aeseq) AS aeseq, try(decode(aeterm)) AS aeterm,
  try(decode(aedecod)) AS aedecod, try(decode(aesev)) AS aesev, try(decode(aestdtc)) AS aestdtc
FROM ae_undecoded raw
WHERE NOT list_bool_or(list_transform(
  [raw.studyid, raw.usubjid, raw.aeterm, raw.aedecod, raw.aesev, raw.aestdtc],
  lambda bytes: bytes IS NOT NULL AND try(decode(bytes)) IS NULL
))
