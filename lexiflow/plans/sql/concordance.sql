-- Every use of every lemma with the five word forms on either side.
WITH d AS (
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
near AS (
  SELECT doc_id, word_no, line_no, form,
         coalesce(list(form) OVER (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []) AS before,
         coalesce(list(form) OVER (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), []) AS after
  FROM w)
SELECT lemma, doc_id, line_no, before, form, after FROM near JOIN wl USING (doc_id, word_no)
