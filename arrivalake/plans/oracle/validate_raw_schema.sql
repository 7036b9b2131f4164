WITH declared(table_name, column_name, expected_type, pos) AS (VALUES
  ('i94_arrivals', 'cicid', 'double', 0),
  ('i94_arrivals', 'i94yr', 'double', 1),
  ('i94_arrivals', 'i94mon', 'double', 2),
  ('i94_arrivals', 'i94cit', 'double', 3),
  ('i94_arrivals', 'i94res', 'double', 4),
  ('i94_arrivals', 'i94port', 'string', 5),
  ('i94_arrivals', 'arrdate', 'double', 6),
  ('i94_arrivals', 'i94mode', 'double', 7),
  ('i94_arrivals', 'i94addr', 'string', 8),
  ('i94_arrivals', 'depdate', 'double', 9),
  ('i94_arrivals', 'i94bir', 'double', 10),
  ('i94_arrivals', 'i94visa', 'double', 11),
  ('i94_arrivals', 'count', 'double', 12),
  ('i94_arrivals', 'dtadfile', 'string', 13),
  ('i94_arrivals', 'visapost', 'string', 14),
  ('i94_arrivals', 'occup', 'string', 15),
  ('i94_arrivals', 'entdepa', 'string', 16),
  ('i94_arrivals', 'entdepd', 'string', 17),
  ('i94_arrivals', 'entdepu', 'string', 18),
  ('i94_arrivals', 'matflag', 'string', 19),
  ('i94_arrivals', 'biryear', 'double', 20),
  ('i94_arrivals', 'dtaddto', 'string', 21),
  ('i94_arrivals', 'gender', 'string', 22),
  ('i94_arrivals', 'insnum', 'string', 23),
  ('i94_arrivals', 'airline', 'string', 24),
  ('i94_arrivals', 'admnum', 'double', 25),
  ('i94_arrivals', 'fltno', 'string', 26),
  ('i94_arrivals', 'visatype', 'string', 27),
  ('i94_arrivals', 'source_file', 'string', 28),
  ('airport_codes', 'ident', 'string', 0),
  ('airport_codes', 'type', 'string', 1),
  ('airport_codes', 'name', 'string', 2),
  ('airport_codes', 'elevation_ft', 'int', 3),
  ('airport_codes', 'continent', 'string', 4),
  ('airport_codes', 'iso_country', 'string', 5),
  ('airport_codes', 'iso_region', 'string', 6),
  ('airport_codes', 'municipality', 'string', 7),
  ('airport_codes', 'gps_code', 'string', 8),
  ('airport_codes', 'iata_code', 'string', 9),
  ('airport_codes', 'local_code', 'string', 10),
  ('airport_codes', 'coordinates', 'string', 11),
  ('city_demographics', 'city', 'string', 0),
  ('city_demographics', 'state', 'string', 1),
  ('city_demographics', 'median_age', 'double', 2),
  ('city_demographics', 'male_population', 'bigint', 3),
  ('city_demographics', 'female_population', 'bigint', 4),
  ('city_demographics', 'total_population', 'bigint', 5),
  ('city_demographics', 'number_of_veterans', 'bigint', 6),
  ('city_demographics', 'foreign_born', 'bigint', 7),
  ('city_demographics', 'average_household_size', 'double', 8),
  ('city_demographics', 'state_code', 'string', 9),
  ('city_demographics', 'race', 'string', 10),
  ('city_demographics', 'count', 'bigint', 11),
  ('city_temperatures', 'dt', 'date', 0),
  ('city_temperatures', 'AverageTemperature', 'double', 1),
  ('city_temperatures', 'AverageTemperatureUncertainty', 'double', 2),
  ('city_temperatures', 'City', 'string', 3),
  ('city_temperatures', 'Country', 'string', 4),
  ('city_temperatures', 'Latitude', 'string', 5),
  ('city_temperatures', 'Longitude', 'string', 6),
  ('state_codes', 'code', 'string', 0),
  ('state_codes', 'state', 'string', 1),
  ('country_codes', 'code', 'bigint', 0),
  ('country_codes', 'country', 'string', 1),
  ('i94_label_lines', 'line_no', 'bigint', 0),
  ('i94_label_lines', 'text', 'string', 1)),
found AS (SELECT table_name, column_name,
  CASE data_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
    WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS found_type
  FROM information_schema.columns
  WHERE table_name IN ('i94_arrivals', 'airport_codes', 'city_demographics', 'city_temperatures', 'state_codes',
                       'country_codes', 'i94_label_lines'))
SELECT coalesce(d.table_name, f.table_name) AS table_name, coalesce(d.column_name, f.column_name) AS column_name,
  d.expected_type, f.found_type,
  CASE WHEN f.found_type IS NULL THEN 'missing' WHEN d.expected_type IS NULL THEN 'unexpected'
       WHEN d.expected_type = f.found_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM declared d FULL OUTER JOIN found f ON d.table_name = f.table_name AND d.column_name = f.column_name
