-- Demographics, with NaN read as null.
SELECT * REPLACE (if(isnan(age), NULL, age) AS age) FROM sdtm_dm
