SELECT studyid, usubjid, subjid, ageu, age, sex, race, trtsdt, trtedt FROM ${dosed_rows}
