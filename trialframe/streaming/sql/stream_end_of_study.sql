SELECT usubjid, rec_no, eosdt, eosstt, dcsreas FROM ${final_events} WHERE usubjid <> ''
