-- Nested dictionary entries of visible source-language lexemes.
WITH a AS (SELECT lex_id, let_attrs AS attrs, lex_sandhi FROM lexeme_attrs),
e AS (
  SELECT x.*, coalesce(a.attrs, 0) AS attrs, a.lex_sandhi
  FROM lexemes x LEFT JOIN a ON a.lex_id = x.lex_id
  WHERE x.lex_language = 'kal' AND coalesce(a.attrs, 0) & 1 = 0),
t AS (
  SELECT k.lex_id, y.lex_language AS lang, y.lex_lexeme AS word, coalesce(k.syn_order, 255) AS o, y.lex_id AS tid
  FROM lexeme_links k JOIN lexemes y ON y.lex_id = k.lex_syn WHERE y.lex_language IN ('eng', 'dan')),
firsts AS (SELECT lex_id, lang, word, min(struct_pack(o := o, tid := tid)) AS best FROM t GROUP BY ALL),
tr AS (SELECT lex_id, lang, list(word ORDER BY best.o, best.tid) AS words FROM firsts GROUP BY lex_id, lang),
stem_lines AS (
  SELECT lex_id, list_filter(
           string_split_regex(lex_stem, '\r\n|[\n\r\x{0b}\x{0c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]'),
           lambda l: NOT regexp_full_match(l, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))
         AS lines
  FROM e WHERE lex_stem IS NOT NULL)
SELECT row_number() OVER (ORDER BY e.lex_lexeme, e.lex_id) AS seq,
  'lex_' || e.lex_id::VARCHAR AS id, e.lex_lexeme AS kalaallisut,
  coalesce((SELECT words FROM tr WHERE tr.lex_id = e.lex_id AND lang = 'eng'), []::VARCHAR[]) AS english,
  coalesce((SELECT words FROM tr WHERE tr.lex_id = e.lex_id AND lang = 'dan'), []::VARCHAR[]) AS danish,
  e.lex_wordclass AS word_class,
  list_filter([coalesce(e.lex_semclass, 'UNK'), coalesce(e.lex_sem2, 'UNK')], lambda c: c NOT IN ('', 'UNK'))
    AS semantic_classes,
  v.val_code AS valence,
  CASE WHEN d.dom_id IS NOT NULL THEN struct_pack(id := 'dom_' || d.dom_id::VARCHAR, code := d.dom_code,
       english := d.dom_eng, danish := d.dom_dan, kalaallisut := d.dom_kal) END AS domain,
  nullif(e.lex_gender, '') AS gender,
  CASE WHEN len(s.lines) > 0 THEN s.lines END AS fst_analyses,
  nullif(coalesce(e.lex_definition, ''), '') AS definition, nullif(e.lex_info, '') AS info,
  nullif(e.lex_verbframe, '') AS verb_frame, nullif(e.lex_oldspelling, '') AS old_spelling,
  CASE e.lex_sandhi WHEN 1 THEN 'tru' WHEN 2 THEN 'add' WHEN 3 THEN 'gem' WHEN 4 THEN 'rec'
                    WHEN 5 THEN 'rep' WHEN 6 THEN 'dep' END AS sandhi,
  struct_pack(archaic := e.attrs & 8 <> 0, plural_only := e.attrs & 32 <> 0, mass := e.attrs & 64 <> 0,
              abbreviation := e.attrs & 128 <> 0, acronym := e.attrs & 256 <> 0,
              derived_morph := e.attrs & 512 <> 0, enclitic := e.attrs & 1024 <> 0) AS attrs
FROM e
LEFT JOIN valence_frames v ON v.val_id = coalesce(e.lex_valence, 0)
LEFT JOIN subject_domains d ON coalesce(e.lex_register, 'nnn') NOT IN ('0', 'nnn', '')
  AND d.dom_id::VARCHAR = coalesce(e.lex_register, 'nnn')
LEFT JOIN stem_lines s ON s.lex_id = e.lex_id
