WITH person AS (
  SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cicid, TRY_CAST(trunc(i94res) AS INTEGER) AS from_country_code, TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
    TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code, visapost AS visa_post, occup AS occupation, visatype AS visa_type,
    TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year, CASE WHEN gender = 'X' THEN 'O' ELSE gender END AS gender, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear
  FROM i94_arrivals)
SELECT * FROM person
