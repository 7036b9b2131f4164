WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
t AS (SELECT DISTINCT TRY_CAST(trunc(admnum) AS BIGINT) AS admnum, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear FROM records),
ti AS (SELECT *, (year(CAST(try_strptime(monthYear, '%b%y') AS DATE)) * 12 + month(CAST(try_strptime(monthYear, '%b%y') AS DATE)) - 1) AS mi FROM t),
f AS (SELECT admnum, min(mi) AS c FROM ti GROUP BY 1),
names AS (SELECT DISTINCT mi, monthYear FROM ti),
j AS (SELECT f.c, CAST(ti.mi - f.c AS INTEGER) AS "offset", count(DISTINCT ti.admnum) AS n_travellers
      FROM ti JOIN f USING (admnum) GROUP BY 1, 2),
z AS (SELECT c, n_travellers AS size FROM j WHERE "offset" = 0)
SELECT names.monthYear AS cohort, j."offset", j.n_travellers, j.n_travellers / z.size AS share
FROM j JOIN z USING (c) JOIN names ON names.mi = j.c
