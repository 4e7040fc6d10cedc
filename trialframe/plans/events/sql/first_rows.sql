SELECT row_number() OVER (ORDER BY rec_no_x, rec_no_y)::INT AS row_no, rec_no_x AS rec_no,
  usubjid, aedecod, aesev, age, sex, actarm
FROM ${enrich_events} QUALIFY row_no <= 5
