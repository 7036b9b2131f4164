WITH l AS (SELECT line_no, regexp_replace(text, '/\*.*?\*/', '', 'g') AS t FROM i94_label_lines),
c AS (SELECT *,
  max(CASE WHEN t LIKE '%/*%' THEN line_no END) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo,
  max(CASE WHEN t LIKE '%*/%' THEN line_no END) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lc
  FROM l),
u AS (SELECT line_no, CASE
    WHEN lo IS NOT NULL AND (lc IS NULL OR lc < lo) THEN
      CASE WHEN t LIKE '%*/%' THEN regexp_extract(t, '\*/(.*)$', 1) ELSE '' END
    WHEN t LIKE '%/*%' THEN regexp_extract(t, '^(.*?)/\*', 1)
    ELSE t END AS t FROM c),
v AS (SELECT *, nullif(regexp_extract(t, '^\s*value\s+\$?([^\s;]+)', 1), '') AS fmt,
        regexp_replace(t, '''(?:[^'']|'''')*''', '', 'g') LIKE '%;%' AS closes FROM u),
b AS (SELECT *,
  max(CASE WHEN fmt IS NOT NULL THEN line_no END) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_no,
  max(CASE WHEN closes THEN line_no END) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS close_no,
  last_value(fmt IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS format
  FROM v)
SELECT format,
  CASE WHEN regexp_extract(t, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 2) <> '' THEN regexp_extract(t, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 2)
       ELSE replace(regexp_extract(t, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 1), '''''', '''') END AS code,
  trim(replace(regexp_extract(t, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 3), '''''', ''''), ' 	') AS label, line_no
FROM b
WHERE open_no IS NOT NULL AND (close_no IS NULL OR close_no < open_no) AND fmt IS NULL
  AND regexp_matches(t, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''')
