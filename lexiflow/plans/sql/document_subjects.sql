-- Words of each document by subject domain, and how much commoner the domain is there than in the corpus.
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
w AS (
  SELECT doc_id, line_no, substr(line, 3, position('>"' IN substr(line, 3)) - 1) AS form,
         row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS word_no
  FROM d WHERE starts_with(line, '"<') AND contains(substr(line, 3), '>"')),
wl AS (
  SELECT DISTINCT r.doc_id, w.word_no, r.lemma
  FROM r ASOF JOIN w ON r.doc_id = w.doc_id AND r.line_no >= w.line_no),
e AS (
  SELECT DISTINCT regexp_extract(key, '^"([^"]*)"', 1) AS lemma, 'dom_' || dom_id AS domain_id
  FROM idx JOIN lexemes l USING (lex_id) LEFT JOIN lexeme_attrs a USING (lex_id)
  JOIN subject_domains s ON s.dom_id::VARCHAR = l.lex_register AND l.lex_register <> '0'
  WHERE regexp_matches(key, '^"[^"]*"') AND coalesce(a.let_attrs, 0) % 2 = 0),
found AS (SELECT DISTINCT doc_id, word_no, domain_id FROM wl JOIN e USING (lemma)),
per_doc AS (SELECT doc_id, count(DISTINCT word_no) AS doc_words FROM found GROUP BY doc_id),
per_domain AS (SELECT domain_id, count(*) AS domain_words FROM found GROUP BY domain_id),
n AS (SELECT doc_id, domain_id, count(*) AS n_words FROM found GROUP BY doc_id, domain_id)
SELECT doc_id, domain_id, n_words, doc_words,
       (n_words / doc_words) / (domain_words / (SELECT sum(doc_words) FROM per_doc)) AS lift
FROM n JOIN per_doc USING (doc_id) JOIN per_domain USING (domain_id)
