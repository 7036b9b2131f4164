WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
r AS (SELECT nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear, TRY_CAST(trunc(cicid) AS INTEGER) AS cicid, CAST(trunc(admnum) AS BIGINT) AS admnum,
        DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_day, DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure
      FROM records)
SELECT a.monthYear, a.cicid, a.admnum, a.arrival_day, 'overlapping_stay' AS problem, CAST(max(b.departure - a.arrival_day) AS INTEGER) AS days
FROM r a JOIN r b ON a.admnum = b.admnum AND b.arrival_day < a.arrival_day AND b.departure > a.arrival_day GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT a.monthYear, a.cicid, a.admnum, a.arrival_day, 'missing_departure', CAST(min(b.arrival_day - a.arrival_day) AS INTEGER)
FROM r a JOIN r b ON a.admnum = b.admnum AND b.arrival_day > a.arrival_day WHERE a.departure IS NULL GROUP BY 1, 2, 3, 4, 5
