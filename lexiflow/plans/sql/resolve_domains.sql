-- Subject domain of every lexeme from its register text.
WITH r AS (SELECT lex_id, coalesce(lex_register, 'nnn') AS register FROM lexemes)
SELECT r.lex_id, r.register,
  CASE WHEN d.dom_id IS NOT NULL THEN struct_pack(id := 'dom_' || d.dom_id::VARCHAR, code := d.dom_code,
       english := d.dom_eng, danish := d.dom_dan, kalaallisut := d.dom_kal) END AS domain,
  r.register NOT IN ('0', 'nnn', '') AND d.dom_id IS NULL AS is_unknown
FROM r LEFT JOIN subject_domains d
  ON r.register NOT IN ('0', 'nnn', '') AND d.dom_id::VARCHAR = r.register
