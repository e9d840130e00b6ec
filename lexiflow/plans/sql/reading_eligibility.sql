-- Tag and gloss eligibility of every distinct corpus line.
WITH d AS (
  SELECT DISTINCT doc_id, line_no, regexp_replace(line, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+$', '') AS line
  FROM corpus_lines),
e AS (
  SELECT *, starts_with(line, E'\t"')
         AND regexp_matches(line, ' (N|V|Pali|Conj|Adv|Interj|Pron|Prop|Num|Symbol)( |$)') AS tag_eligible
  FROM d)
SELECT doc_id, line_no, line, tag_eligible, tag_eligible AND NOT contains(line, ' <tr-done> ') AS gloss_eligible
FROM e
