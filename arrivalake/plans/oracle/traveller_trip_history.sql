WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
r AS (SELECT TRY_CAST(trunc(admnum) AS BIGINT) AS admnum, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear, TRY_CAST(trunc(cicid) AS INTEGER) AS cicid,
             (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS arrival_day FROM records),
n AS (SELECT *, row_number() OVER w AS trip_no, lag(arrival_day) OVER w AS prev_day
      FROM r WINDOW w AS (PARTITION BY admnum ORDER BY arrival_day ASC NULLS LAST,
                          (year(CAST(try_strptime(monthYear, '%b%y') AS DATE)) * 12 + month(CAST(try_strptime(monthYear, '%b%y') AS DATE)) - 1) ASC NULLS LAST, cicid))
SELECT admnum, monthYear, cicid, arrival_day, CAST(trip_no AS INTEGER) AS trip_no,
  CAST(arrival_day - prev_day AS INTEGER) AS days_since_previous FROM n
