WITH d AS (SELECT *, count(*) AS n FROM i94_arrivals GROUP BY ALL)
SELECT source_file, cicid, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM d GROUP BY 1, 2 HAVING sum(n) > 1
