SELECT 'i94_arrivals' AS table_name, count(*) AS n_rows, CAST(29 AS INTEGER) AS n_columns FROM i94_arrivals
UNION ALL SELECT 'airport_codes' AS table_name, count(*) AS n_rows, CAST(12 AS INTEGER) AS n_columns FROM airport_codes
UNION ALL SELECT 'city_demographics' AS table_name, count(*) AS n_rows, CAST(12 AS INTEGER) AS n_columns FROM city_demographics
UNION ALL SELECT 'city_temperatures' AS table_name, count(*) AS n_rows, CAST(7 AS INTEGER) AS n_columns FROM city_temperatures
UNION ALL SELECT 'state_codes' AS table_name, count(*) AS n_rows, CAST(2 AS INTEGER) AS n_columns FROM state_codes
UNION ALL SELECT 'country_codes' AS table_name, count(*) AS n_rows, CAST(2 AS INTEGER) AS n_columns FROM country_codes
UNION ALL SELECT 'i94_label_lines' AS table_name, count(*) AS n_rows, CAST(2 AS INTEGER) AS n_columns FROM i94_label_lines
