WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
c AS (SELECT i94addr AS state_code, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear, count(*) AS n FROM records GROUP BY 1, 2),
m AS (SELECT DISTINCT nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear FROM i94_arrivals),
s AS (SELECT DISTINCT state_code FROM c),
g AS (SELECT s.state_code, m.monthYear, (year(CAST(try_strptime(m.monthYear, '%b%y') AS DATE)) * 12 + month(CAST(try_strptime(m.monthYear, '%b%y') AS DATE)) - 1) AS mi FROM s, m),
f AS (SELECT g.state_code, g.monthYear, g.mi, coalesce(c.n, 0) AS n_records
      FROM g LEFT JOIN c ON g.state_code IS NOT DISTINCT FROM c.state_code AND g.monthYear = c.monthYear),
w AS (SELECT *, lag(n_records) OVER (PARTITION BY state_code ORDER BY mi) AS prev_n,
        sum(n_records) OVER (PARTITION BY state_code ORDER BY mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
      FROM f)
SELECT state_code, monthYear, n_records, prev_n, n_records - prev_n AS change,
  CASE WHEN prev_n <> 0 THEN (n_records - prev_n) / prev_n END AS pct_change, CAST(ytd AS BIGINT) AS ytd FROM w
