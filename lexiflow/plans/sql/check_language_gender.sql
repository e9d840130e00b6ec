SELECT lex_id, 'lex_language' AS column_name, lex_language AS value
FROM lexemes WHERE lex_language NOT IN ('kal', 'eng', 'dan', 'lat', 'fra', 'deu')
UNION ALL
SELECT lex_id, 'lex_gender', lex_gender FROM lexemes WHERE lex_gender NOT IN ('c', 'n', 'm', 'f')
