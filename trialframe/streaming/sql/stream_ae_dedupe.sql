SELECT DISTINCT * EXCLUDE (rec_no, loaded_at, astdt, aendt) FROM ${ae}
