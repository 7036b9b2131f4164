WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
s AS (SELECT monthYear, cicid, admnum, port, state_code, arrival, coalesce(departure, DATE '9999-12-31') AS until FROM (
  SELECT regexp_extract(source_file, 'i94_(.*?)_sub', 1) AS monthYear, CAST(trunc(cicid) AS INT) AS cicid, TRY_CAST(trunc(admnum) AS BIGINT) AS admnum, i94port AS port,
    i94addr AS state_code, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INT) AS arrival, DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INT) AS departure FROM records)
  WHERE arrival IS NOT NULL AND admnum IS NOT NULL AND (departure IS NULL OR departure >= arrival)),
n AS (SELECT row_number() OVER () AS id, * FROM s)
SELECT a.monthYear, a.cicid, a.admnum, a.port, count(b.id) AS n_contacts
FROM n a LEFT JOIN n b ON a.port IS NOT DISTINCT FROM b.port AND a.admnum <> b.admnum AND a.arrival <= b.until AND b.arrival <= a.until
GROUP BY a.id, a.monthYear, a.cicid, a.admnum, a.port
