WITH person AS (
  SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cicid, TRY_CAST(trunc(i94res) AS INTEGER) AS from_country_code, TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
    TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code, visapost AS visa_post, occup AS occupation, visatype AS visa_type,
    TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year, CASE WHEN gender = 'X' THEN 'O' ELSE gender END AS gender, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear
  FROM i94_arrivals), trip AS (
  SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cicid, TRY_CAST(trunc(admnum) AS BIGINT) AS admnum, i94port AS iata_code, i94addr AS state_code, airline,
    fltno, entdepa, entdepd, entdepu, matflag, CAST((DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS TIMESTAMP) AS arrival_date, CAST((DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER)) AS TIMESTAMP) AS departure_date,
    CAST(CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS TIMESTAMP) AS deadline_departure, nullif(regexp_extract(source_file, 'i94_(.*?)_sub', 1), '') AS monthYear
  FROM i94_arrivals)
SELECT p.monthYear, p.cicid, p.age, p.gender, t.admnum, t.state_code, t.arrival_date
FROM person p JOIN trip t ON p.monthYear = t.monthYear AND p.cicid = t.cicid
