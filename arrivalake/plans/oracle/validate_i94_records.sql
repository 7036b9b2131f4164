WITH r AS (SELECT *, 
  (SELECT count(*) FROM country_codes k WHERE k.code = a.i94res) AS kc,
  (SELECT count(*) FROM state_codes s WHERE s.code = a.i94addr) AS ks FROM i94_arrivals a),
f AS (SELECT source_file, cicid, admnum, list_sort(list_filter([
  CASE WHEN i94bir IS NOT NULL AND (isnan(i94bir) OR i94bir < 0 OR i94bir > 120) THEN 'bad_age' END,
  CASE WHEN dtaddto IS NOT NULL AND dtaddto <> 'D/S' AND NOT (regexp_full_match(dtaddto, '[0-9]{8}')
       AND try_strptime(dtaddto, '%m%d%Y') IS NOT NULL) THEN 'bad_deadline' END,
  CASE WHEN i94addr IS NOT NULL AND ks = 0 THEN 'bad_state' END,
  CASE WHEN depdate < arrdate THEN 'departs_before_arrival' END,
  CASE WHEN arrdate IS NULL OR isnan(arrdate) THEN 'no_arrival' END,
  CASE WHEN kc = 0 THEN 'unknown_country' END], lambda x: x IS NOT NULL)) AS reasons FROM r)
SELECT source_file, cicid, admnum, reasons, len(reasons) = 0 AS valid FROM f
