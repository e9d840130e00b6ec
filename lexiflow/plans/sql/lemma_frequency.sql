-- Readings and documents per lemma of the distinct tag-eligible corpus readings.
WITH d AS (
  SELECT DISTINCT doc_id, line_no, regexp_replace(line, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+$', '') AS line
  FROM corpus_lines),
r AS (
  SELECT doc_id, regexp_extract(line, '^\t"([^"]*)"', 1) AS lemma
  FROM d
  WHERE starts_with(line, E'\t"')
    AND regexp_matches(line, ' (N|V|Pali|Conj|Adv|Interj|Pron|Prop|Num|Symbol)( |$)')
    AND regexp_matches(line, '^\t"[^"]*"'))
SELECT lemma, count(*) AS n_readings, count(DISTINCT doc_id) AS n_docs FROM r GROUP BY lemma
