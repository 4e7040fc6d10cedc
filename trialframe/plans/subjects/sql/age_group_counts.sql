WITH counts AS (
  SELECT studyid, b.agegrp1, band_no, count(*) FILTER (s.agegrp1 = b.agegrp1) AS n
  FROM ${subjects} s, (VALUES ('<65', 1), ('65-74', 2), ('75+', 3)) b(agegrp1, band_no)
  WHERE studyid IS NOT NULL GROUP BY studyid, b.agegrp1, band_no
)
SELECT *, row_number() OVER (PARTITION BY studyid ORDER BY n DESC, band_no)::INT AS count_rank
FROM counts
