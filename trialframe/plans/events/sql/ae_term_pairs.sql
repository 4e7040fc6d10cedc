WITH members AS (
  SELECT DISTINCT usubjid, aedecod FROM sdtm_ae WHERE usubjid <> '' AND aedecod <> ''
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY aedecod) AS n FROM members
)
SELECT a.aedecod AS term_a, b.aedecod AS term_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
  count(*) * (SELECT count(DISTINCT usubjid) FROM members) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.usubjid = b.usubjid AND a.aedecod < b.aedecod
GROUP BY a.aedecod, b.aedecod, a.n, b.n HAVING count(*) >= 5
