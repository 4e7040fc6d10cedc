WITH gaps AS (
  SELECT usubjid, dosed_on + 1 AS gap_start,
    lead(dosed_on) OVER (PARTITION BY usubjid ORDER BY dosed_on) - 1 AS gap_end
  FROM ${dosed_days}
)
SELECT usubjid, row_number() OVER (PARTITION BY usubjid ORDER BY gap_start)::INT AS gap_no,
  gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days
FROM gaps WHERE gap_start <= gap_end
