WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
)
SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cicid, TRY_CAST(trunc(admnum) AS BIGINT) AS admnum, i94port AS iata_code, i94addr AS state_code, airline,
  fltno, entdepa, entdepd, entdepu, matflag, CAST((DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS TIMESTAMP) AS arrival_date, CAST((DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER)) AS TIMESTAMP) AS departure_date,
  CAST(CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS TIMESTAMP) AS deadline_departure, CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS file_date, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear
FROM records
