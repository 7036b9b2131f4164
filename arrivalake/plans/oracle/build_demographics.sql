SELECT TRY_CAST(male_population AS BIGINT) AS male_population,
  TRY_CAST(female_population AS BIGINT) AS female_population, TRY_CAST(total_population AS BIGINT) AS total_population,
  TRY_CAST(number_of_veterans AS BIGINT) AS num_veterans, TRY_CAST(foreign_born AS BIGINT) AS foreign_born,
  average_household_size AS avg_household_size, race, median_age, CAST('0x' || substr(md5(coalesce(CAST(length(state_code) AS VARCHAR) || ':' || state_code, '~') || coalesce(CAST(length(city) AS VARCHAR) || ':' || city, '~')), 1, 15) AS BIGINT) AS city_id
FROM city_demographics WHERE city IS NOT NULL AND state_code IS NOT NULL
