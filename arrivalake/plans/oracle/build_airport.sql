WITH airport AS (
  SELECT ident AS icao_code, type, name, elevation_ft, iata_code,
    TRY_CAST(split_part(coordinates, ', ', 2) AS DOUBLE) AS airport_latitude,
    TRY_CAST(split_part(coordinates, ', ', 1) AS DOUBLE) AS airport_longitude,
    CASE WHEN CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END IS NOT NULL AND municipality IS NOT NULL THEN CAST('0x' || substr(md5(coalesce(CAST(length(CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END) AS VARCHAR) || ':' || CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END, '~') || coalesce(CAST(length(municipality) AS VARCHAR) || ':' || municipality, '~')), 1, 15) AS BIGINT) END AS city_id
  FROM airport_codes WHERE iso_country = 'US')
SELECT * FROM airport
