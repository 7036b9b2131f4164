WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
r AS (SELECT TRY_CAST(trunc(i94res) AS INTEGER) AS country_code, visatype, CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS deadline, CASE WHEN DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) <= DATE '2016-12-31' THEN DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) END AS departure
      FROM records),
k AS (SELECT * FROM r WHERE deadline IS NOT NULL AND (departure IS NOT NULL OR deadline < DATE '2016-12-31')),
c AS (SELECT country_code, visatype, count(*) AS n_known,
        count(*) FILTER (WHERE departure > deadline OR (departure IS NULL AND deadline < DATE '2016-12-31')) AS n_overstay
      FROM k GROUP BY 1, 2)
SELECT c.country_code, cc.country, visatype, n_known, n_overstay, n_overstay / n_known AS overstay_rate
FROM c LEFT JOIN country_codes cc ON c.country_code = cc.code
