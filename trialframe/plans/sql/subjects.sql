-- The demographics rows whose id is present and unique.
SELECT * FROM ${dosed_rows} WHERE usubjid IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY usubjid) = 1
