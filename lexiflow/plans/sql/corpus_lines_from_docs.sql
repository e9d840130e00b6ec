-- Numbered lines of every distinct document, trailing white space removed.
WITH d AS (SELECT doc_id, any_value(text) AS text FROM corpus_docs GROUP BY doc_id),
s AS (SELECT doc_id, string_split_regex(regexp_replace(text, '\r?\n$', ''), '\r?\n') AS parts FROM d),
u AS (SELECT doc_id, unnest(parts) AS raw, unnest(range(len(parts))) AS pos FROM s)
SELECT doc_id, pos::BIGINT AS line_no, regexp_replace(raw, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}]+$', '') AS line FROM u
