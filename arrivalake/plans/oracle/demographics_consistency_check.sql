WITH base AS (SELECT city, state_code, count(*) AS n_rows,
  count(*) FILTER (WHERE male_population IS NOT NULL AND female_population IS NOT NULL AND total_population IS NOT NULL
                   AND male_population + female_population <> total_population) AS mism
  FROM city_demographics GROUP BY 1, 2),
dup AS (SELECT DISTINCT city, state_code FROM (SELECT *, count(*) AS n FROM city_demographics GROUP BY ALL) WHERE n > 1),
ver AS (SELECT city, state_code, count(*) AS v FROM (SELECT DISTINCT city, state_code, median_age, male_population,
  female_population, total_population, number_of_veterans, foreign_born, average_household_size FROM city_demographics) GROUP BY 1, 2)
SELECT city, state_code, 'duplicate_rows' AS problem, n_rows FROM base
  WHERE EXISTS (SELECT 1 FROM dup WHERE dup.city IS NOT DISTINCT FROM base.city AND dup.state_code IS NOT DISTINCT FROM base.state_code)
UNION ALL SELECT city, state_code, 'figures_differ', n_rows FROM base
  WHERE EXISTS (SELECT 1 FROM ver WHERE ver.city IS NOT DISTINCT FROM base.city AND ver.state_code IS NOT DISTINCT FROM base.state_code AND v > 1)
UNION ALL SELECT city, state_code, 'sum_mismatch', n_rows FROM base WHERE mism > 0
