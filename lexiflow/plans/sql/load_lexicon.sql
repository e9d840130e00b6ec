-- Lexemes with the declared defaults applied; null times read as the fixed load time.
SELECT lex_id, lex_lexeme, lex_wordclass, coalesce(lex_valence, 0) AS lex_valence, lex_language, lex_stem,
       coalesce(lex_semclass, 'UNK') AS lex_semclass, coalesce(lex_sem2, 'UNK') AS lex_sem2,
       coalesce(lex_register, 'nnn') AS lex_register, lex_gender, coalesce(lex_tiebreak, '') AS lex_tiebreak,
       lex_info, lex_verbframe, lex_oldspelling, coalesce(lex_definition, '') AS lex_definition, lex_misc,
       coalesce(lex_ctime, TIMESTAMP '2026-01-01 00:00:00') AS lex_ctime,
       coalesce(lex_stamp, TIMESTAMP '2026-01-01 00:00:00') AS lex_stamp, wp_uid
FROM lexemes
