-- Attribute flags and sandhi code of every lexeme.
WITH a AS (
  SELECT l.lex_id, coalesce(t.let_attrs, 0) AS attrs, t.lex_sandhi, t.lex_id IS NOT NULL AS has_row
  FROM lexemes l LEFT JOIN lexeme_attrs t ON t.lex_id = l.lex_id)
SELECT lex_id, attrs,
  (attrs & 1) <> 0 AS hidden, (attrs & 2) <> 0 AS root, (attrs & 4) <> 0 AS artificial,
  (attrs & 8) <> 0 AS archaic, (attrs & 16) <> 0 AS alternate, (attrs & 32) <> 0 AS plural_only,
  (attrs & 64) <> 0 AS mass, (attrs & 128) <> 0 AS abbreviation, (attrs & 256) <> 0 AS acronym,
  (attrs & 512) <> 0 AS derived_morph, (attrs & 1024) <> 0 AS enclitic, (attrs & 2048) <> 0 AS strict_stem,
  (attrs & 4096) <> 0 AS qual_plus, (attrs & 8192) <> 0 AS qual_minus, (attrs & 16384) <> 0 AS quant_plus,
  (attrs & 32768) <> 0 AS quant_minus,
  CASE lex_sandhi WHEN 1 THEN 'tru' WHEN 2 THEN 'add' WHEN 3 THEN 'gem' WHEN 4 THEN 'rec'
                  WHEN 5 THEN 'rep' WHEN 6 THEN 'dep' END AS sandhi,
  has_row AND (lex_sandhi < 0 OR lex_sandhi > 6) AS sandhi_invalid
FROM a
