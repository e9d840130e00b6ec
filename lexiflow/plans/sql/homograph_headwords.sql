-- Headwords shared by two or more published entries.
SELECT x.lex_lexeme AS kalaallisut, count(*) AS n_entries, list(x.lex_id ORDER BY x.lex_id) AS lex_ids
FROM lexemes x LEFT JOIN lexeme_attrs a ON a.lex_id = x.lex_id
WHERE x.lex_language = 'kal' AND coalesce(a.let_attrs, 0) & 1 = 0
GROUP BY x.lex_lexeme HAVING count(*) >= 2
