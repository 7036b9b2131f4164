SELECT CAST(code AS INTEGER) AS code, country FROM country_codes
