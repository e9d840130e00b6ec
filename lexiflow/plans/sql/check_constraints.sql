-- Declared NOT NULL, primary key, unique and foreign key violations of the lexicon tables, after defaults.
WITH lx AS (
  SELECT lex_id, lex_lexeme, lex_wordclass, lex_language, coalesce(lex_valence, 0) AS lex_valence,
         coalesce(lex_semclass, 'UNK') AS lex_semclass, coalesce(lex_sem2, 'UNK') AS lex_sem2,
         coalesce(lex_register, 'nnn') AS lex_register, coalesce(lex_tiebreak, '') AS lex_tiebreak
  FROM lexemes),
k AS (SELECT coalesce(lex_id::VARCHAR, '') AS key, * FROM lx),
nk AS (
  SELECT *, count(*) OVER (PARTITION BY lex_lexeme, lex_language, lex_wordclass, lex_valence, lex_semclass,
                                        lex_sem2, lex_register, lex_tiebreak) AS n_natural,
         count(*) OVER (PARTITION BY lex_id) AS n_id
  FROM k)
SELECT 'lexemes' AS table_name, 'not_null' AS constraint_kind, c AS column_names, key, 'error' AS severity
FROM k, (VALUES ('lex_id'), ('lex_lexeme'), ('lex_wordclass'), ('lex_language')) v(c)
WHERE (c = 'lex_id' AND lex_id IS NULL) OR (c = 'lex_lexeme' AND lex_lexeme IS NULL)
   OR (c = 'lex_wordclass' AND lex_wordclass IS NULL) OR (c = 'lex_language' AND lex_language IS NULL)
UNION ALL SELECT 'lexemes', 'primary_key', 'lex_id', key, 'error' FROM nk WHERE n_id > 1
UNION ALL SELECT 'lexemes', 'unique',
  'lex_lexeme,lex_language,lex_wordclass,lex_valence,lex_semclass,lex_sem2,lex_register,lex_tiebreak', key, 'error'
  FROM nk WHERE n_natural > 1
UNION ALL SELECT 'lexemes', 'foreign_key', 'lex_wordclass', key, 'warning' FROM k
  WHERE lex_wordclass IS NOT NULL AND lex_wordclass NOT IN (SELECT wc_class FROM word_classes WHERE wc_class IS NOT NULL)
UNION ALL SELECT 'lexemes', 'foreign_key', 'lex_semclass', key, 'warning' FROM k
  WHERE lex_semclass NOT IN (SELECT sem_code FROM semantic_classes WHERE sem_code IS NOT NULL)
UNION ALL SELECT 'lexemes', 'foreign_key', 'lex_sem2', key, 'warning' FROM k
  WHERE lex_sem2 NOT IN (SELECT sem_code FROM semantic_classes WHERE sem_code IS NOT NULL)
UNION ALL SELECT 'lexemes', 'foreign_key', 'lex_valence', key, 'warning' FROM k
  WHERE lex_valence <> 0 AND lex_valence NOT IN (SELECT val_id FROM valence_frames WHERE val_id IS NOT NULL)
UNION ALL SELECT 'lexemes', 'foreign_key', 'lex_gender', coalesce(lex_id::VARCHAR, ''), 'warning' FROM lexemes
  WHERE lex_gender NOT IN ('c', 'n', 'm', 'f')
UNION ALL SELECT 'lexemes', 'foreign_key', 'lex_register', key, 'warning' FROM k
  WHERE lex_register NOT IN ('0', 'nnn', '')
    AND lex_register NOT IN (SELECT dom_id::VARCHAR FROM subject_domains WHERE dom_id IS NOT NULL)
UNION ALL SELECT 'lexeme_attrs', 'not_null', c, coalesce(a.lex_id::VARCHAR, ''), 'error'
  FROM lexeme_attrs a, (VALUES ('lex_id'), ('let_attrs'), ('lex_sandhi')) v(c)
  WHERE (c = 'lex_id' AND a.lex_id IS NULL) OR (c = 'let_attrs' AND a.let_attrs IS NULL)
     OR (c = 'lex_sandhi' AND a.lex_sandhi IS NULL)
UNION ALL SELECT 'lexeme_attrs', 'primary_key', 'lex_id', coalesce(lex_id::VARCHAR, ''), 'error'
  FROM (SELECT lex_id, count(*) OVER (PARTITION BY lex_id) AS n FROM lexeme_attrs) WHERE n > 1
UNION ALL SELECT 'lexeme_attrs', 'foreign_key', 'lex_id', lex_id::VARCHAR, 'warning' FROM lexeme_attrs
  WHERE lex_id IS NOT NULL AND lex_id NOT IN (SELECT lex_id FROM lexemes WHERE lex_id IS NOT NULL)
UNION ALL SELECT 'lexeme_links', 'not_null', c, coalesce(l.lex_id::VARCHAR, '') || '|' || coalesce(l.lex_syn::VARCHAR, ''), 'error'
  FROM lexeme_links l, (VALUES ('lex_id'), ('lex_syn')) v(c)
  WHERE (c = 'lex_id' AND l.lex_id IS NULL) OR (c = 'lex_syn' AND l.lex_syn IS NULL)
UNION ALL SELECT 'lexeme_links', 'primary_key', 'lex_id,lex_syn',
  coalesce(lex_id::VARCHAR, '') || '|' || coalesce(lex_syn::VARCHAR, ''), 'error'
  FROM (SELECT lex_id, lex_syn, count(*) OVER (PARTITION BY lex_id, lex_syn) AS n FROM lexeme_links) WHERE n > 1
UNION ALL SELECT 'lexeme_links', 'foreign_key', 'lex_id', lex_id::VARCHAR || '|' || coalesce(lex_syn::VARCHAR, ''), 'warning'
  FROM lexeme_links WHERE lex_id IS NOT NULL AND lex_id NOT IN (SELECT lex_id FROM lexemes WHERE lex_id IS NOT NULL)
UNION ALL SELECT 'lexeme_links', 'foreign_key', 'lex_syn', coalesce(lex_id::VARCHAR, '') || '|' || lex_syn::VARCHAR, 'warning'
  FROM lexeme_links WHERE lex_syn IS NOT NULL AND lex_syn NOT IN (SELECT lex_id FROM lexemes WHERE lex_id IS NOT NULL)
UNION ALL SELECT 'word_classes', 'primary_key', 'wc_class', coalesce(wc_class, ''), 'error'
  FROM (SELECT wc_class, count(*) OVER (PARTITION BY wc_class) AS n FROM word_classes) WHERE n > 1
UNION ALL SELECT 'semantic_classes', 'primary_key', 'sem_code', coalesce(sem_code, ''), 'error'
  FROM (SELECT sem_code, count(*) OVER (PARTITION BY sem_code) AS n FROM semantic_classes) WHERE n > 1
UNION ALL SELECT 'valence_frames', 'primary_key', 'val_id', coalesce(val_id::VARCHAR, ''), 'error'
  FROM (SELECT val_id, count(*) OVER (PARTITION BY val_id) AS n FROM valence_frames) WHERE n > 1
UNION ALL SELECT 'valence_frames', 'unique', 'val_code', coalesce(val_id::VARCHAR, ''), 'error'
  FROM (SELECT val_id, count(*) OVER (PARTITION BY val_code) AS n FROM valence_frames) WHERE n > 1
UNION ALL SELECT 'subject_domains', 'primary_key', 'dom_id', coalesce(dom_id::VARCHAR, ''), 'error'
  FROM (SELECT dom_id, count(*) OVER (PARTITION BY dom_id) AS n FROM subject_domains) WHERE n > 1
UNION ALL SELECT 'subject_domains', 'unique', 'dom_code', coalesce(dom_id::VARCHAR, ''), 'error'
  FROM (SELECT dom_id, count(*) OVER (PARTITION BY dom_code) AS n FROM subject_domains) WHERE n > 1
