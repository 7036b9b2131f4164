SELECT * FROM airport_codes ORDER BY ident LIMIT 20
