WITH results AS (
  SELECT rec_no, usubjid, lbtestcd AS paramcd,
    CASE WHEN regexp_matches(lbdtc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND lbdtc NOT LIKE '0000%'
      THEN try_cast(lbdtc[1:10] AS DATE) END AS adt,
    if(isnan(lbstresn), NULL, lbstresn) AS aval,
    if(isnan(lbstnrlo), NULL, lbstnrlo) AS low,
    if(isnan(lbstnrhi), NULL, lbstnrhi) AS high
  FROM sdtm_lb WHERE lbtestcd <> ''
), dated AS (
  SELECT r.rec_no, usubjid, actarm AS trta, paramcd, adt,
    (adt - trtsdt + (adt >= trtsdt)::INT)::INT AS ady,
    CASE WHEN ady > 140 THEN 24 WHEN ady > 84 THEN 16 WHEN ady > 1 THEN 8 END AS avisitn,
    aval,
    CASE WHEN aval IS NULL OR coalesce(low, high) IS NULL THEN NULL
      WHEN aval < low THEN 'LOW' WHEN aval > high THEN 'HIGH' ELSE 'NORMAL' END AS anrind
  FROM results r JOIN ${subjects} s USING (usubjid)
), baselines AS (
  SELECT * FROM dated WHERE aval IS NOT NULL AND ady <= 1
  QUALIFY row_number() OVER (PARTITION BY usubjid, paramcd ORDER BY ady DESC, rec_no DESC) = 1
), visits AS (
  SELECT rec_no FROM dated WHERE aval IS NOT NULL AND avisitn IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY usubjid, paramcd, avisitn ORDER BY abs(ady - 7 * avisitn), rec_no DESC
  ) = 1
)
SELECT d.*, if(d.rec_no = b.rec_no, 'Y', 'N') AS ablfl, b.aval AS base, b.anrind AS bnrind,
  CASE WHEN d.ady > 1 THEN d.aval - b.aval END AS chg,
  if(v.rec_no IS NULL, 'N', 'Y') AS anl01fl
FROM dated d
LEFT JOIN baselines b ON b.usubjid = d.usubjid AND b.paramcd = d.paramcd
LEFT JOIN visits v ON v.rec_no = d.rec_no
