SELECT state_code, avg(median_age) AS median_age, CAST(sum(total_population) AS BIGINT) AS total_population,
  CAST(sum(foreign_born) AS BIGINT) AS foreign_born
FROM city_demographics WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY 1
