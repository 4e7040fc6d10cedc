WITH merged AS ${enrich_events}, terms AS (
  SELECT aedecod, row_number() OVER (ORDER BY count(*) DESC, aedecod)::INT AS term_rank,
    count(*) AS term_total
  FROM merged WHERE aedecod IS NOT NULL GROUP BY aedecod
)
SELECT aedecod, term_rank, term_total, actarm, count(*) AS n
FROM merged JOIN terms USING (aedecod) WHERE term_rank <= 5 AND actarm IS NOT NULL GROUP BY ALL
