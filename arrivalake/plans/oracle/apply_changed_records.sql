WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
),
old AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals WHERE dtadfile IS NULL OR dtadfile <= '20161130')
  WHERE version_no = 1
),
versions AS (SELECT n.source_file, n.cicid, o.version IS NULL AS is_new, list_filter([CASE WHEN o."admnum" IS DISTINCT FROM n."admnum" THEN 'admnum' END,
    CASE WHEN o."airline" IS DISTINCT FROM n."airline" THEN 'airline' END,
    CASE WHEN o."arrdate" IS DISTINCT FROM n."arrdate" THEN 'arrdate' END,
    CASE WHEN o."biryear" IS DISTINCT FROM n."biryear" THEN 'biryear' END,
    CASE WHEN o."cicid" IS DISTINCT FROM n."cicid" THEN 'cicid' END,
    CASE WHEN o."count" IS DISTINCT FROM n."count" THEN 'count' END,
    CASE WHEN o."depdate" IS DISTINCT FROM n."depdate" THEN 'depdate' END,
    CASE WHEN o."dtaddto" IS DISTINCT FROM n."dtaddto" THEN 'dtaddto' END,
    CASE WHEN o."dtadfile" IS DISTINCT FROM n."dtadfile" THEN 'dtadfile' END,
    CASE WHEN o."entdepa" IS DISTINCT FROM n."entdepa" THEN 'entdepa' END,
    CASE WHEN o."entdepd" IS DISTINCT FROM n."entdepd" THEN 'entdepd' END,
    CASE WHEN o."entdepu" IS DISTINCT FROM n."entdepu" THEN 'entdepu' END,
    CASE WHEN o."fltno" IS DISTINCT FROM n."fltno" THEN 'fltno' END,
    CASE WHEN o."gender" IS DISTINCT FROM n."gender" THEN 'gender' END,
    CASE WHEN o."i94addr" IS DISTINCT FROM n."i94addr" THEN 'i94addr' END,
    CASE WHEN o."i94bir" IS DISTINCT FROM n."i94bir" THEN 'i94bir' END,
    CASE WHEN o."i94cit" IS DISTINCT FROM n."i94cit" THEN 'i94cit' END,
    CASE WHEN o."i94mode" IS DISTINCT FROM n."i94mode" THEN 'i94mode' END,
    CASE WHEN o."i94mon" IS DISTINCT FROM n."i94mon" THEN 'i94mon' END,
    CASE WHEN o."i94port" IS DISTINCT FROM n."i94port" THEN 'i94port' END,
    CASE WHEN o."i94res" IS DISTINCT FROM n."i94res" THEN 'i94res' END,
    CASE WHEN o."i94visa" IS DISTINCT FROM n."i94visa" THEN 'i94visa' END,
    CASE WHEN o."i94yr" IS DISTINCT FROM n."i94yr" THEN 'i94yr' END,
    CASE WHEN o."insnum" IS DISTINCT FROM n."insnum" THEN 'insnum' END,
    CASE WHEN o."matflag" IS DISTINCT FROM n."matflag" THEN 'matflag' END,
    CASE WHEN o."occup" IS DISTINCT FROM n."occup" THEN 'occup' END,
    CASE WHEN o."source_file" IS DISTINCT FROM n."source_file" THEN 'source_file' END,
    CASE WHEN o."visapost" IS DISTINCT FROM n."visapost" THEN 'visapost' END,
    CASE WHEN o."visatype" IS DISTINCT FROM n."visatype" THEN 'visatype' END], lambda x: x IS NOT NULL) AS differing
  FROM records n LEFT JOIN (SELECT *, 1 AS version FROM old) o ON o.source_file IS NOT DISTINCT FROM n.source_file AND o.cicid IS NOT DISTINCT FROM n.cicid)
SELECT source_file, cicid, CASE WHEN is_new THEN 'new' ELSE 'corrected' END AS change, CASE WHEN is_new THEN [] ELSE differing END AS changed_columns
FROM versions WHERE is_new OR len(differing) > 0
