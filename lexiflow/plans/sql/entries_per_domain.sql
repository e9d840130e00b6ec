-- Published entries per subject domain, with one row for entries without a domain.
WITH e AS (
  SELECT coalesce(x.lex_register, 'nnn') AS register
  FROM lexemes x LEFT JOIN lexeme_attrs a ON a.lex_id = x.lex_id
  WHERE x.lex_language = 'kal' AND coalesce(a.let_attrs, 0) & 1 = 0),
d AS (
  SELECT CASE WHEN s.dom_id IS NOT NULL THEN 'dom_' || s.dom_id::VARCHAR END AS domain_id,
         e.register NOT IN ('0', 'nnn', '') AND s.dom_id IS NULL AS is_unknown
  FROM e LEFT JOIN subject_domains s ON e.register NOT IN ('0', 'nnn', '') AND s.dom_id::VARCHAR = e.register)
SELECT domain_id, count(*) AS n_entries, count(*) FILTER (WHERE is_unknown) AS n_unknown
FROM d GROUP BY domain_id
