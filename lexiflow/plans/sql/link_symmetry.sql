WITH links AS (
    SELECT lex_id, lex_syn FROM lexeme_links UNION SELECT lex_id, lex_syn FROM reverse_links
), named AS (
    SELECT l.lex_id, l.lex_syn, s.lex_language AS source_lang, t.lex_language AS target_lang,
           s.lex_lexeme AS source_word, t.lex_lexeme AS target_word,
           NOT EXISTS (SELECT 1 FROM links b WHERE b.lex_id = l.lex_syn AND b.lex_syn = l.lex_id) AS one_way
    FROM links l JOIN lexemes s ON s.lex_id = l.lex_id JOIN lexemes t ON t.lex_id = l.lex_syn
), counted AS (
    SELECT *, count(*) OVER pair AS pair_links, count(*) FILTER (WHERE one_way) OVER pair AS pair_one_way
    FROM named WINDOW pair AS (PARTITION BY source_lang, target_lang)
)
SELECT lex_id, lex_syn, source_lang, target_lang, source_word, target_word, pair_links, pair_one_way
FROM counted WHERE one_way
