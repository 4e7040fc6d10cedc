WITH merged AS ${enrich_events}
SELECT count(DISTINCT rec_no_x) AS n_events, count(*) AS n_merged,
  count(DISTINCT usubjid) AS n_subjects, count(*) FILTER (rec_no_y IS NULL) AS n_unmatched,
  (SELECT count(*) FROM (SELECT 1 FROM merged GROUP BY rec_no_x HAVING count(*) > 1))
    AS n_multiplied
FROM merged
