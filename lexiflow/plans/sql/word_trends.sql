-- Monthly readings of each lemma, their share of all readings and its change from the month before.
WITH d AS (SELECT doc_id, any_value(text) AS text, date_trunc('month', any_value(written_at))::DATE AS month FROM corpus_docs GROUP BY doc_id),
s AS (SELECT month, unnest(string_split_regex(text, '\r?\n')) AS raw FROM d),
l AS (SELECT month, regexp_replace(raw, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+$', '') AS line FROM s),
r AS (
  SELECT month, regexp_extract(line, '^\t"([^"]*)"', 1) AS lemma
  FROM l
  WHERE starts_with(line, E'\t"')
    AND regexp_matches(line, ' (N|V|Pali|Conj|Adv|Interj|Pron|Prop|Num|Symbol)( |$)')
    AND regexp_matches(line, '^\t"[^"]*"')),
c AS (SELECT lemma, month, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT month, count(*) AS total FROM r GROUP BY month),
k AS (SELECT lemma, month FROM c UNION SELECT lemma, (month + INTERVAL 1 MONTH)::DATE FROM c)
SELECT k.lemma, k.month, coalesce(c.n, 0) AS n_readings, coalesce(c.n, 0) / t.total AS share,
       coalesce(c.n, 0) / t.total - coalesce(p.n, 0) / b.total AS change
FROM k JOIN t ON t.month = k.month
LEFT JOIN c ON c.lemma = k.lemma AND c.month = k.month
LEFT JOIN c p ON p.lemma = k.lemma AND p.month = (k.month - INTERVAL 1 MONTH)::DATE
LEFT JOIN t b ON b.month = (k.month - INTERVAL 1 MONTH)::DATE
