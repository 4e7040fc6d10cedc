WITH RECURSIVE nodes AS (
  SELECT DISTINCT usubjid FROM sdtm_dm WHERE usubjid IS NOT NULL
), links AS (
  SELECT usubjid AS a, qval AS b FROM sdtm_suppdm
  WHERE rdomain = 'DM' AND qnam = 'PREVSUBJ' AND usubjid IN (FROM nodes) AND qval IN (FROM nodes)
), both_ways AS (
  SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(usubjid, other) AS (
  SELECT usubjid, usubjid FROM nodes
  UNION SELECT usubjid, b FROM reach JOIN both_ways ON a = other
)
SELECT usubjid, min(other) AS person_id, count(*) AS n_enrolments FROM reach GROUP BY usubjid
