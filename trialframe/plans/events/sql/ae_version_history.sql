WITH keyed AS (
  SELECT *, (aedecod, aesev, aeser, aeout, aestdtc, aeendtc) AS content
  FROM ${ae} WHERE usubjid <> '' AND aeseq IS NOT NULL
), changes AS (
  FROM keyed QUALIFY content
    IS DISTINCT FROM lag(content) OVER (PARTITION BY usubjid, aeseq ORDER BY loaded_at, rec_no)
)
SELECT usubjid, aeseq, (row_number() OVER trail)::INT AS version_no, rec_no, aedecod, aesev, aeser,
  aeout, aestdtc, aeendtc, loaded_at AS valid_from, lead(loaded_at) OVER trail AS valid_to
FROM changes WINDOW trail AS (PARTITION BY usubjid, aeseq ORDER BY loaded_at, rec_no)
