WITH c AS (SELECT i94port AS port, count(*) AS n FROM i94_arrivals GROUP BY 1)
SELECT port, CAST(n AS DOUBLE) AS est_rows FROM c WHERE n >= 0.01 * (SELECT count(*) FROM i94_arrivals)
