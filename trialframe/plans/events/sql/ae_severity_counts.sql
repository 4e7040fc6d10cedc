SELECT aesev, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, aesev)::INT AS count_rank,
  row_number() OVER (ORDER BY aesev)::INT AS label_rank
FROM ${enrich_events} WHERE aesev IS NOT NULL GROUP BY aesev
