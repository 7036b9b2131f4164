WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
d AS (SELECT i94port AS port, (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS day, count(*) AS n_records
      FROM records WHERE (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) IS NOT NULL GROUP BY 1, 2)
SELECT a.port, a.day, a.n_records, CAST(sum(b.n_records) AS BIGINT) AS rolling_7d,
  sum(b.n_records) / 7.0 AS rolling_avg
FROM d a JOIN d b ON a.port = b.port AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.port, a.day, a.n_records
