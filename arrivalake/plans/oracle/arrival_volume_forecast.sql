WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
c AS (SELECT i94port AS port, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear, count(*) AS n FROM records GROUP BY 1, 2),
mm AS (SELECT DISTINCT nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear FROM i94_arrivals),
m AS (SELECT monthYear, CAST(row_number() OVER (ORDER BY (year(CAST(try_strptime(monthYear, '%b%y') AS DATE)) * 12 + month(CAST(try_strptime(monthYear, '%b%y') AS DATE)) - 1)) - 1 AS DOUBLE) AS t FROM mm),
g AS (SELECT p.port, m.monthYear, m.t, CAST(coalesce(c.n, 0) AS DOUBLE) AS n
      FROM (SELECT DISTINCT port FROM c) p CROSS JOIN m LEFT JOIN c ON c.port IS NOT DISTINCT FROM p.port AND c.monthYear = m.monthYear),
lt AS (SELECT max(t) AS last_t FROM m),
tt AS (SELECT t, sum(n) AS n FROM g GROUP BY t),
lv AS (SELECT sum(n * pow(0.7, last_t - t)) / sum(pow(0.7, last_t - t)) AS level, sum(n) AS everything FROM tt, lt),
f AS (SELECT port, sum(n) AS n, max(n) FILTER (WHERE t = last_t) AS last_n FROM g, lt GROUP BY port),
nx AS (SELECT lower(strftime(CAST(try_strptime(monthYear, '%b%y') AS DATE) + INTERVAL 1 MONTH, '%b%y')) AS forecast_month
       FROM m, lt WHERE t = last_t)
SELECT port, forecast_month, n / everything * level AS forecast, CAST(last_n AS BIGINT) AS last_month_records, n / everything AS share
FROM f, nx, lv
