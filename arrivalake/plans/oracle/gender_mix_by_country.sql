WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
g AS (SELECT TRY_CAST(trunc(i94res) AS INTEGER) AS country_code, CASE WHEN gender = 'X' THEN 'O' ELSE gender END AS g FROM records),
c AS (SELECT country_code, count(*) FILTER (WHERE g = 'M') AS male, count(*) FILTER (WHERE g = 'F') AS female,
        count(*) FILTER (WHERE g = 'O') AS other,
        count(*) FILTER (WHERE g IS NULL OR g NOT IN ('M', 'F', 'O')) AS unknown, count(*) AS total
      FROM g GROUP BY 1)
SELECT c.country_code, k.country, male, female, other, unknown, total
FROM c LEFT JOIN country_codes k ON c.country_code = k.code
