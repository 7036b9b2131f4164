WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
c AS (SELECT nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear, i94addr AS state_code, TRY_CAST(trunc(i94res) AS INTEGER) AS country_code, count(*) AS n
      FROM records GROUP BY 1, 2, 3),
pools AS (SELECT monthYear, state_code, coalesce(sum(n) FILTER (country_code IS NULL OR n < 10), 0) AS held FROM c GROUP BY 1, 2),
joining AS (SELECT monthYear, state_code, arg_min(country_code, (n, country_code)) AS next_code FROM c WHERE country_code IS NOT NULL AND n >= 10 GROUP BY 1, 2),
dealt AS (
  SELECT c.*, c.country_code IS NULL OR n < 10 OR (held BETWEEN 1 AND 9 AND c.country_code = next_code) AS pooled
  FROM c JOIN pools p ON c.monthYear IS NOT DISTINCT FROM p.monthYear AND c.state_code IS NOT DISTINCT FROM p.state_code
  LEFT JOIN joining j ON c.monthYear IS NOT DISTINCT FROM j.monthYear AND c.state_code IS NOT DISTINCT FROM j.state_code)
SELECT monthYear, state_code, d.country_code, k.country, CAST(1 AS BIGINT) AS n_countries, n AS n_records
FROM dealt d LEFT JOIN country_codes k ON d.country_code = k.code WHERE NOT pooled
UNION ALL
SELECT monthYear, state_code, NULL, 'OTHER', count(*), CAST(sum(n) AS BIGINT) FROM dealt WHERE pooled GROUP BY 1, 2 HAVING sum(n) >= 10
