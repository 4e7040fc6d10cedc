SELECT row_number() OVER (ORDER BY eosdt DESC NULLS LAST, rec_no) AS line_no,
  rec_no, usubjid, dscat, dsdecod, eosdt
FROM ${ds} ORDER BY line_no
