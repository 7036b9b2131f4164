WITH city AS (
  SELECT state_code, city, CAST('0x' || substr(md5(coalesce(CAST(length(state_code) AS VARCHAR) || ':' || state_code, '~') || coalesce(CAST(length(city) AS VARCHAR) || ':' || city, '~')), 1, 15) AS BIGINT) AS city_id FROM (
    SELECT DISTINCT state_code, city FROM (
      SELECT CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS state_code, municipality AS city FROM airport_codes WHERE iso_country = 'US'
      UNION ALL SELECT state_code, city FROM city_demographics)))
SELECT * FROM city
