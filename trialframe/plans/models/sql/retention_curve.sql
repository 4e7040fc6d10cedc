WITH followed AS ${follow_up}, days AS (
  SELECT actarm, day_no,
    (SELECT count(*) FROM followed o WHERE o.actarm = f.actarm AND o.day_no >= f.day_no)
      AS n_at_risk,
    count(*) FILTER (dropout) AS n_dropouts, count(*) FILTER (NOT dropout) AS n_censored
  FROM followed f GROUP BY actarm, day_no
)
SELECT *, product(1 - n_dropouts / n_at_risk) OVER (PARTITION BY actarm ORDER BY day_no) AS survival
FROM days
