WITH parameters(paramcd) AS (VALUES ('ANY'), ('SERIOUS')), firsts AS (
  SELECT usubjid, paramcd, astdt, rec_no AS source_rec_no
  FROM ${emergent_events}, parameters WHERE paramcd = 'ANY' OR aeser = 'Y'
  QUALIFY row_number() OVER (PARTITION BY usubjid, paramcd ORDER BY astdt, rec_no) = 1
), last_seen AS (
  SELECT usubjid, max(eosdt) AS eosdt FROM ${ds} WHERE dscat = 'DISPOSITION EVENT' GROUP BY usubjid
)
SELECT usubjid, paramcd, actarm, coalesce(astdt, greatest(trtsdt, trtedt, eosdt)) AS adt,
  (adt - trtsdt + 1)::INT AS aval, (astdt IS NULL)::INT AS cnsr, source_rec_no
FROM (FROM ${subjects}, parameters WHERE trtsdt IS NOT NULL)
LEFT JOIN firsts USING (usubjid, paramcd) LEFT JOIN last_seen USING (usubjid)
