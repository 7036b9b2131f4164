WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
s AS (SELECT visatype, TRY_CAST(trunc(depdate) AS INTEGER) - TRY_CAST(trunc(arrdate) AS INTEGER) AS stay FROM records
      WHERE arrdate IS NOT NULL AND depdate IS NOT NULL),
b AS (SELECT visatype, count(*) AS n_stays, count(*) FILTER (WHERE stay < 0) AS n_negative,
        avg(stay) FILTER (WHERE stay >= 0) AS mean_stay, CAST(min(stay) FILTER (WHERE stay >= 0) AS INTEGER) AS min_stay,
        CAST(max(stay) FILTER (WHERE stay >= 0) AS INTEGER) AS max_stay FROM s GROUP BY 1),
q AS (SELECT visatype, CAST(quantile_disc(stay, 0.5) AS INTEGER) AS median_stay,
        CAST(quantile_disc(stay, 0.9) AS INTEGER) AS p90_stay FROM s WHERE stay >= 0 GROUP BY 1)
SELECT b.visatype, n_stays, n_negative, mean_stay, min_stay, median_stay, p90_stay, max_stay
FROM b LEFT JOIN q ON b.visatype IS NOT DISTINCT FROM q.visatype
