SELECT rec_no, aestdtc,
  CASE WHEN coalesce(aestdtc, '') = '' THEN 'missing'
    WHEN astdt IS NOT NULL AND aestdtc[12:13] < '24'
      AND regexp_full_match(aestdtc[11:], 'T[0-9]{2}(:[0-5][0-9]){1,2}') THEN 'time'
    WHEN astdt IS NOT NULL THEN 'day'
    WHEN aestdtc LIKE '0000%' THEN 'invalid'
    WHEN regexp_full_match(aestdtc, '[0-9]{4}-[0-9]{2}') AND aestdtc[6:7] BETWEEN '01' AND '12'
      THEN 'month'
    WHEN regexp_full_match(aestdtc, '[0-9]{4}(---[0-9]{2})?') THEN 'year'
    ELSE 'invalid' END AS date_precision,
  astdt AS strict_date,
  CASE date_precision WHEN 'month' THEN try_cast(aestdtc || '-01' AS DATE)
    WHEN 'year' THEN try_cast(aestdtc[1:4] || '-01-01' AS DATE) ELSE astdt END AS completed_date,
  CASE date_precision WHEN 'time' THEN try_cast((aestdtc || ':00')[1:19] AS TIMESTAMP)
    END AS onset_time
FROM ${ae}
