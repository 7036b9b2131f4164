WITH records AS (
  SELECT * EXCLUDE (version_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, cicid
      ORDER BY dtadfile DESC NULLS LAST, "cicid" ASC NULLS FIRST, "i94yr" ASC NULLS FIRST, "i94mon" ASC NULLS FIRST, "i94cit" ASC NULLS FIRST, "i94res" ASC NULLS FIRST, "i94port" ASC NULLS FIRST, "arrdate" ASC NULLS FIRST, "i94mode" ASC NULLS FIRST, "i94addr" ASC NULLS FIRST, "depdate" ASC NULLS FIRST, "i94bir" ASC NULLS FIRST, "i94visa" ASC NULLS FIRST, "count" ASC NULLS FIRST, "dtadfile" ASC NULLS FIRST, "visapost" ASC NULLS FIRST, "occup" ASC NULLS FIRST, "entdepa" ASC NULLS FIRST, "entdepd" ASC NULLS FIRST, "entdepu" ASC NULLS FIRST, "matflag" ASC NULLS FIRST, "biryear" ASC NULLS FIRST, "dtaddto" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "insnum" ASC NULLS FIRST, "airline" ASC NULLS FIRST, "admnum" ASC NULLS FIRST, "fltno" ASC NULLS FIRST, "visatype" ASC NULLS FIRST, "source_file" ASC NULLS FIRST) AS version_no
    FROM i94_arrivals)
  WHERE version_no = 1
), blk AS (SELECT min(line_no) AS s FROM i94_label_lines WHERE regexp_matches(text, '^\s*value\s+\$?i94prtl')),
endl AS (SELECT min(line_no) AS e FROM i94_label_lines, blk
         WHERE line_no > s AND regexp_replace(text, '''(?:[^'']|'''')*''', '', 'g') LIKE '%;%'),
ports AS (SELECT line_no,
            CASE WHEN regexp_extract(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 2) <> '' THEN regexp_extract(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 2)
                 ELSE replace(regexp_extract(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 1), '''''', '''') END AS code,
            trim(replace(regexp_extract(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''', 3), '''''', ''''), ' 	') AS label
          FROM i94_label_lines, blk, endl
          WHERE line_no > s AND line_no <= e AND regexp_matches(text, '^\s*(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''')),
pl AS (SELECT code AS port, arg_max(label, line_no) AS label FROM ports GROUP BY 1),
j AS (SELECT r.i94port, CASE WHEN pl.label LIKE '%,%'
        THEN regexp_replace(regexp_extract(pl.label, ',([^,]*)$', 1), '^\s+|\s+$', '', 'g') END AS port_state
      FROM records r LEFT JOIN pl ON r.i94port = pl.port)
SELECT port_state, count(*) AS n_records, count(DISTINCT i94port) AS n_ports FROM j GROUP BY 1
