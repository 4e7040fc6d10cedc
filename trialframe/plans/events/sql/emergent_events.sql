-- The events of subjects that began on or after the first dose.
SELECT e.* EXCLUDE (studyid), s.studyid, s.actarm, s.trtsdt, s.trtedt
FROM ${ae} e JOIN ${subjects} s USING (usubjid) WHERE astdt >= trtsdt
