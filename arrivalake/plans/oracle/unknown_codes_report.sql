WITH blk AS (SELECT min(line_no) AS s FROM i94_label_lines WHERE regexp_matches(text, '^\s*value\s+\$?i94prtl')),
endl AS (SELECT min(line_no) AS e FROM i94_label_lines, blk
         WHERE line_no > s AND regexp_replace(text, '''(?:[^'']|'''')*''', '', 'g') LIKE '%;%'),
ports AS (SELECT line_no,
            CASE WHEN regexp_extract(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 2) <> '' THEN regexp_extract(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 2)
                 ELSE replace(regexp_extract(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 1), '''''', '''') END AS code,
            trim(replace(regexp_extract(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 3), '''''', ''''), ' 	') AS label
          FROM i94_label_lines, blk, endl
          WHERE line_no > s AND line_no <= e AND regexp_matches(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''')),
cv AS (SELECT unnest(list_distinct(list_filter([i94res, i94cit], lambda x: x IS NOT NULL))) AS v FROM i94_arrivals),
c AS (SELECT 'country' AS code_kind, CAST(TRY_CAST(trunc(v) AS BIGINT) AS VARCHAR) AS code, count(*) AS n_rows
      FROM cv WHERE v NOT IN (SELECT CAST(code AS DOUBLE) FROM country_codes) GROUP BY v),
s AS (SELECT 'state', i94addr, count(*) FROM i94_arrivals
      WHERE i94addr IS NOT NULL AND i94addr NOT IN (SELECT code FROM state_codes) GROUP BY i94addr),
p AS (SELECT 'port', i94port, count(*) FROM i94_arrivals
      WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM ports) GROUP BY i94port)
SELECT * FROM c UNION ALL SELECT * FROM s UNION ALL SELECT * FROM p
