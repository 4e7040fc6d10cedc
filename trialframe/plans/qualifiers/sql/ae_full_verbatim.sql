WITH pieces AS (
  SELECT usubjid, key_number AS aeseq, try_cast(qnam[7:] AS INT) AS piece_no,
    arg_min(qval, rec_no) AS piece
  FROM ${supp}
  WHERE code = 'AE' AND rdomain = 'AE' AND idvar = 'AESEQ' AND qval IS NOT NULL
    AND regexp_full_match(qnam, 'AETERM[1-9][0-9]?')
  GROUP BY ALL
)
SELECT rec_no, usubjid, aeseq,
  concat_ws(' ', nullif(aeterm, ''), string_agg(nullif(piece, ''), ' ' ORDER BY piece_no))
    AS full_term,
  count(*)::INT AS n_pieces, max(piece_no) > count(*) AS has_gap
FROM sdtm_ae JOIN pieces USING (usubjid, aeseq) GROUP BY rec_no, usubjid, aeseq, aeterm
