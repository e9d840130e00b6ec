-- Lexemes per language: total, hidden, published and used as translation targets.
WITH l AS (
  SELECT x.lex_id, x.lex_language, coalesce(a.let_attrs, 0) & 1 <> 0 AS hidden
  FROM lexemes x LEFT JOIN lexeme_attrs a ON a.lex_id = x.lex_id),
tg AS (SELECT DISTINCT k.lex_syn FROM lexeme_links k WHERE k.lex_id IN (SELECT lex_id FROM lexemes))
SELECT lex_language, count(*) AS n_lexemes, count(*) FILTER (WHERE hidden) AS n_hidden,
       count(*) FILTER (WHERE lex_language = 'kal' AND NOT hidden) AS n_published,
       count(*) FILTER (WHERE lex_id IN (SELECT lex_syn FROM tg)) AS n_targets
FROM l GROUP BY lex_language
