WITH a AS (SELECT ident, municipality, iso_region,
  CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS st
  FROM airport_codes WHERE iso_country = 'US')
SELECT ident, municipality, iso_region,
  CASE WHEN municipality IS NULL AND st IS NULL THEN 'no_city_no_state' WHEN municipality IS NULL THEN 'no_city'
       ELSE 'no_state' END AS reason
FROM a WHERE municipality IS NULL OR st IS NULL
