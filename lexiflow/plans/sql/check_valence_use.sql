-- Verbs whose use with or without an object contradicts their stored valence.
WITH src AS (
  SELECT lex_id, lex_valence,
         regexp_replace(coalesce(lex_stem, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g') AS stem
  FROM lexemes WHERE lex_language = 'kal'),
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
  FROM parsed),
idx AS (
  SELECT key, lex_id FROM stems
UNION ALL SELECT replace(key, ' Gram/HV Gram/IV ', ' Gram/HV '), lex_id
  FROM stems WHERE contains(key, ' Gram/HV Gram/IV ')
UNION ALL SELECT replace(key, '" ', CASE lex_valence WHEN 1 THEN '" Gram/IV ' ELSE '" Gram/TV ' END), lex_id
  FROM stems WHERE NOT contains(key, 'Gram/') AND lex_valence IN (1, 2)),
d AS (
  SELECT DISTINCT doc_id, line_no, regexp_replace(line, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+$', '') AS line
  FROM corpus_lines),
r AS (
  SELECT doc_id, line_no, line, regexp_extract(line, '^\t"([^"]*)"', 1) AS lemma
  FROM d
  WHERE starts_with(line, E'\t"')
    AND regexp_matches(line, ' (N|V|Pali|Conj|Adv|Interj|Pron|Prop|Num|Symbol)( |$)')
    AND regexp_matches(line, '^\t"[^"]*"')),
t AS (
  SELECT *, list_position(list_transform(tags, lambda t: t IN ('N', 'V', 'Pali', 'Conj', 'Adv', 'Interj', 'Pron', 'Prop', 'Num', 'Symbol')), true) AS pos_at
  FROM (SELECT *, list_filter(string_split(substr(line, length(lemma) + 4), ' ')[2:], lambda t: t <> '') AS tags FROM r)),
v AS (
  SELECT regexp_extract(key, '^"([^"]*)"', 1) AS lemma, min(coalesce(l.lex_valence, 0)) AS low, max(coalesce(l.lex_valence, 0)) AS high
  FROM idx JOIN lexemes l USING (lex_id)
  WHERE regexp_matches(key, '^"[^"]*"') AND NOT contains(key, ' Der/') AND lex_wordclass = 'v'
  GROUP BY 1),
u AS (
  SELECT lemma, len(list_filter(tags[pos_at + 1:], lambda t: regexp_full_match(t, '[0-9]?(Sg|Pl|Du)O'))) > 0 AS transitive
  FROM t
  WHERE tags[pos_at] = 'V' AND len(list_filter(tags, lambda t: t IN ('Gram/HV', 'Gram/Refl') OR starts_with(t, 'Der/'))) = 0),
n AS (
  SELECT lemma, count(*) FILTER (transitive) AS n_transitive, count(*) FILTER (NOT transitive) AS n_other FROM u GROUP BY lemma)
SELECT lemma, CASE low WHEN 1 THEN 'IV' ELSE 'TV' END AS stored, n_transitive, n_other
FROM v JOIN n USING (lemma)
WHERE low = high AND ((low = 1 AND n_transitive > 0) OR (low = 2 AND n_other > 0))
