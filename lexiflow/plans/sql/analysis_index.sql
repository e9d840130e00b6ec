-- Lookup keys of source-language lexemes from headword derivations and stored analyses.
WITH src AS (
  SELECT lex_id, lex_lexeme, lex_valence,
         regexp_replace(coalesce(lex_stem, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g') AS stem
  FROM lexemes WHERE lex_language = 'kal'),
derivation AS (
  SELECT lex_lexeme || ' ' || upper(regexp_extract(lex_lexeme, '^.* Der/[nv]([nv])', 1)) AS key, lex_id,
         'derivation' AS origin
  FROM src WHERE regexp_matches(lex_lexeme, ' Der/[nv][nv]')),
lines AS (
  SELECT lex_id, lex_valence, unnest(string_split(stem, E'\n')) AS line FROM src),
parsed AS (
  SELECT lex_id, lex_valence,
         CASE WHEN starts_with(line, '+') THEN '+' || split_part(substr(line, 2), '+', 1)
              ELSE split_part(line, '+', 1) END AS lemma,
         CASE WHEN starts_with(line, '+') THEN string_split(substr(line, 2), '+')[2:]
              ELSE string_split(line, '+')[2:] END AS tags
  FROM lines WHERE line <> '' AND contains(CASE WHEN starts_with(line, '+') THEN substr(line, 2) ELSE line END, '+')),
stems AS (
  SELECT lex_id, lex_valence,
         '"' || lemma || '" ' || array_to_string(list_filter(tags, lambda t:
           NOT regexp_matches(t, '^(Gram|Dial|Orth|Olang|OLang|Heur|Hyb|Err)/')
           OR t IN ('Gram/HV', 'Gram/IV', 'Gram/TV', 'Gram/Refl')), ' ') AS key
  FROM parsed)
SELECT key, lex_id, origin FROM derivation
UNION ALL SELECT key, lex_id, 'stem' FROM stems
UNION ALL SELECT replace(key, ' Gram/HV Gram/IV ', ' Gram/HV '), lex_id, 'half_transitive'
  FROM stems WHERE contains(key, ' Gram/HV Gram/IV ')
UNION ALL SELECT replace(key, '" ', CASE lex_valence WHEN 1 THEN '" Gram/IV ' ELSE '" Gram/TV ' END), lex_id, 'valence'
  FROM stems WHERE NOT contains(key, 'Gram/') AND lex_valence IN (1, 2)
