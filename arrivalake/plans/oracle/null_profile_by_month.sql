WITH m AS (SELECT nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear, * FROM i94_arrivals)
SELECT monthYear, 'cicid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "cicid" IS NULL) AS null_count, count(*) FILTER (WHERE "cicid" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'i94yr' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94yr" IS NULL) AS null_count, count(*) FILTER (WHERE "i94yr" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'i94mon' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94mon" IS NULL) AS null_count, count(*) FILTER (WHERE "i94mon" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'i94cit' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94cit" IS NULL) AS null_count, count(*) FILTER (WHERE "i94cit" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'i94res' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94res" IS NULL) AS null_count, count(*) FILTER (WHERE "i94res" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'i94port' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94port" IS NULL) AS null_count, count(*) FILTER (WHERE "i94port" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'arrdate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "arrdate" IS NULL) AS null_count, count(*) FILTER (WHERE "arrdate" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'i94mode' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94mode" IS NULL) AS null_count, count(*) FILTER (WHERE "i94mode" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'i94addr' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94addr" IS NULL) AS null_count, count(*) FILTER (WHERE "i94addr" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'depdate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "depdate" IS NULL) AS null_count, count(*) FILTER (WHERE "depdate" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'i94bir' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94bir" IS NULL) AS null_count, count(*) FILTER (WHERE "i94bir" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'i94visa' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94visa" IS NULL) AS null_count, count(*) FILTER (WHERE "i94visa" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'count' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "count" IS NULL) AS null_count, count(*) FILTER (WHERE "count" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'dtadfile' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "dtadfile" IS NULL) AS null_count, count(*) FILTER (WHERE "dtadfile" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'visapost' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "visapost" IS NULL) AS null_count, count(*) FILTER (WHERE "visapost" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'occup' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "occup" IS NULL) AS null_count, count(*) FILTER (WHERE "occup" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'entdepa' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "entdepa" IS NULL) AS null_count, count(*) FILTER (WHERE "entdepa" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'entdepd' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "entdepd" IS NULL) AS null_count, count(*) FILTER (WHERE "entdepd" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'entdepu' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "entdepu" IS NULL) AS null_count, count(*) FILTER (WHERE "entdepu" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'matflag' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "matflag" IS NULL) AS null_count, count(*) FILTER (WHERE "matflag" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'biryear' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "biryear" IS NULL) AS null_count, count(*) FILTER (WHERE "biryear" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'dtaddto' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "dtaddto" IS NULL) AS null_count, count(*) FILTER (WHERE "dtaddto" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'gender' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "gender" IS NULL) AS null_count, count(*) FILTER (WHERE "gender" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'insnum' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "insnum" IS NULL) AS null_count, count(*) FILTER (WHERE "insnum" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'airline' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "airline" IS NULL) AS null_count, count(*) FILTER (WHERE "airline" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'admnum' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "admnum" IS NULL) AS null_count, count(*) FILTER (WHERE "admnum" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'fltno' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fltno" IS NULL) AS null_count, count(*) FILTER (WHERE "fltno" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'visatype' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "visatype" IS NULL) AS null_count, count(*) FILTER (WHERE "visatype" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
UNION ALL SELECT monthYear, 'source_file' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "source_file" IS NULL) AS null_count, count(*) FILTER (WHERE "source_file" IS NULL) / count(*) AS null_share FROM m GROUP BY 1
