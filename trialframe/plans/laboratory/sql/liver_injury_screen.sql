WITH ratios AS (
  SELECT a.rec_no, a.usubjid, trta AS actarm, paramcd, adt, aval / lbstnrhi AS ratio
  FROM ${adlb_build} a JOIN sdtm_lb USING (rec_no)
  WHERE ady > 1 AND aval IS NOT NULL AND lbstnrhi > 0 AND NOT isnan(lbstnrhi)
), signals AS (
  SELECT e.usubjid, e.adt AS signal_date, min(l.adt) AS bili_date
  FROM ratios e JOIN ratios l ON l.usubjid = e.usubjid AND l.adt BETWEEN e.adt AND e.adt + 30
  WHERE e.paramcd IN ('ALT', 'AST') AND e.ratio >= 3 AND l.paramcd IN ('BILI', 'ALP') AND l.ratio >= 2
  GROUP BY e.usubjid, e.adt HAVING bool_and(l.paramcd = 'BILI')
  QUALIFY row_number() OVER (PARTITION BY e.usubjid ORDER BY e.adt) = 1
)
SELECT usubjid, actarm, max(ratio) FILTER (paramcd <> 'BILI') AS peak_enzyme,
  max(ratio) FILTER (paramcd = 'BILI') AS peak_bili, signal_date, bili_date
FROM ratios LEFT JOIN signals USING (usubjid)
WHERE paramcd IN ('ALT', 'AST', 'BILI') GROUP BY ALL
