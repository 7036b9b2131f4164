SELECT nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear, i94port AS port, count(*) AS n_rows, count(DISTINCT cicid) AS n_records
FROM i94_arrivals GROUP BY 1, 2
