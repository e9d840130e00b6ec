-- Lexicon rows that indexing, tagging or export must skip or degrade, with the reason.
WITH src AS (
  SELECT lex_id,
         regexp_replace(coalesce(lex_stem, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g') AS stem
  FROM lexemes WHERE lex_language = 'kal'),
lines AS (SELECT lex_id, unnest(string_split(stem, E'\n')) AS line FROM src),
visible AS (
  SELECT x.lex_id, coalesce(x.lex_register, 'nnn') AS register
  FROM lexemes x LEFT JOIN lexeme_attrs a ON a.lex_id = x.lex_id
  WHERE x.lex_language = 'kal' AND coalesce(a.let_attrs, 0) & 1 = 0)
SELECT 'malformed_analysis' AS kind, lex_id, NULL::VARCHAR AS code, line AS detail
  FROM lines WHERE line <> '' AND NOT contains(line, '+')
UNION ALL SELECT 'unknown_domain', lex_id, NULL, register FROM visible
  WHERE register NOT IN ('0', 'nnn', '')
    AND register NOT IN (SELECT dom_id::VARCHAR FROM subject_domains WHERE dom_id IS NOT NULL)
UNION ALL SELECT 'unknown_sandhi', lex_id, NULL, lex_sandhi::VARCHAR FROM lexeme_attrs
  WHERE lex_id IN (SELECT lex_id FROM lexemes) AND NOT coalesce(lex_sandhi BETWEEN 0 AND 6, false)
UNION ALL SELECT 'unmapped_verbal_class', NULL::BIGINT, sem_code, sem_eng FROM semantic_classes
  WHERE starts_with(sem_code, 'V.') AND (sem_eng IS NULL OR NOT starts_with(sem_eng, ':'))
UNION ALL SELECT 'unmapped_word_class', lex_id, lex_wordclass, NULL FROM lexemes
  WHERE lex_wordclass IS NULL OR lower(lex_wordclass) NOT IN
    ('t', 'v', 'pali', 'conj', 'adv', 'intj', 'pron', 'prop', 'num', 'symbol', 'adj', 'part', 'prep')
