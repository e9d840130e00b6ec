-- Published entries without an English or without a Danish translation.
WITH e AS (
  SELECT x.lex_id, x.lex_lexeme
  FROM lexemes x LEFT JOIN lexeme_attrs a ON a.lex_id = x.lex_id
  WHERE x.lex_language = 'kal' AND coalesce(a.let_attrs, 0) & 1 = 0),
t AS (
  SELECT DISTINCT k.lex_id, y.lex_language AS lang
  FROM lexeme_links k JOIN lexemes y ON y.lex_id = k.lex_syn WHERE y.lex_language IN ('eng', 'dan')),
f AS (
  SELECT e.lex_id, e.lex_lexeme,
         NOT EXISTS (SELECT 1 FROM t WHERE t.lex_id = e.lex_id AND t.lang = 'eng') AS missing_english,
         NOT EXISTS (SELECT 1 FROM t WHERE t.lex_id = e.lex_id AND t.lang = 'dan') AS missing_danish
  FROM e)
SELECT 'lex_' || lex_id::VARCHAR AS id, lex_lexeme AS kalaallisut, missing_english, missing_danish
FROM f WHERE missing_english OR missing_danish
