-- Ordered, duplicate-free translation words per (source lexeme, target language).
WITH t AS (
  SELECT k.lex_id, x.lex_language AS lang, x.lex_lexeme AS word, coalesce(k.syn_order, 255) AS o, x.lex_id AS tid
  FROM lexeme_links k JOIN lexemes x ON x.lex_id = k.lex_syn
  WHERE x.lex_language IN ('eng', 'dan')),
firsts AS (
  SELECT lex_id, lang, word, min(struct_pack(o := o, tid := tid)) AS best FROM t GROUP BY ALL)
SELECT f.lex_id, f.lang, list(f.word ORDER BY f.best.o, f.best.tid) AS words,
       (SELECT count(*) FROM t WHERE t.lex_id = f.lex_id AND t.lang = f.lang) AS n_targets
FROM firsts f GROUP BY f.lex_id, f.lang
