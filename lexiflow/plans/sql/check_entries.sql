-- Structural faults of published dictionary entry records, per export.
WITH r AS (
  SELECT export_id, rec_id, CASE WHEN json_valid(body) THEN json(body) END AS v
  FROM export_records WHERE dataset = 'lexicon'),
o AS (SELECT *, v IS NOT NULL AND json_type(v) = 'OBJECT' AS is_obj FROM r),
fields AS (
  SELECT export_id, rec_id, json_extract(v, '$.id') AS id, json_extract(v, '$.kalaallisut') AS hw,
         json_extract(v, '$.word_class') AS wc, json_type(json_extract(v, '$.english')) AS t_en,
         json_type(json_extract(v, '$.danish')) AS t_da, json_type(json_extract(v, '$.semantic_classes')) AS t_sem,
         json_type(json_extract(v, '$.attrs')) AS t_attrs, json_type(json_extract(v, '$.domain')) AS t_dom
  FROM o WHERE is_obj),
falsy AS (
  SELECT *,
    id IS NULL OR json_type(id) = 'NULL' OR id::VARCHAR IN ('""', 'false', '[]', '{}')
      OR coalesce(json_type(id) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(id::VARCHAR AS DOUBLE) = 0, false) AS no_id,
    hw IS NULL OR json_type(hw) = 'NULL' OR hw::VARCHAR IN ('""', 'false', '[]', '{}')
      OR coalesce(json_type(hw) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(hw::VARCHAR AS DOUBLE) = 0, false) AS no_hw,
    wc IS NULL OR json_type(wc) = 'NULL' OR wc::VARCHAR IN ('""', 'false', '[]', '{}')
      OR coalesce(json_type(wc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(wc::VARCHAR AS DOUBLE) = 0, false) AS no_wc
  FROM fields),
ok AS (
  SELECT *, id::VARCHAR AS entry_id,
         row_number() OVER (PARTITION BY export_id, id::VARCHAR ORDER BY rec_id) AS n
  FROM falsy WHERE NOT no_id)
SELECT export_id, NULL::BIGINT AS rec_id, 'no_entries' AS rule, NULL::VARCHAR AS entry_id
  FROM (SELECT DISTINCT export_id FROM export_records)
  WHERE export_id NOT IN (SELECT export_id FROM r)
UNION ALL SELECT export_id, rec_id, 'not_object', NULL FROM o WHERE NOT is_obj
UNION ALL SELECT export_id, rec_id, 'missing_id', NULL FROM falsy WHERE no_id
UNION ALL SELECT export_id, rec_id, 'duplicate_id', entry_id FROM ok WHERE n > 1
UNION ALL SELECT export_id, rec_id, 'missing_headword', entry_id FROM ok WHERE no_hw
UNION ALL SELECT export_id, rec_id, 'missing_word_class', entry_id FROM ok WHERE no_wc
UNION ALL SELECT export_id, rec_id, 'english_not_list', entry_id FROM ok WHERE t_en IS DISTINCT FROM 'ARRAY'
UNION ALL SELECT export_id, rec_id, 'danish_not_list', entry_id FROM ok WHERE t_da IS DISTINCT FROM 'ARRAY'
UNION ALL SELECT export_id, rec_id, 'semantic_classes_not_list', entry_id FROM ok WHERE t_sem IS DISTINCT FROM 'ARRAY'
UNION ALL SELECT export_id, rec_id, 'attrs_not_object', entry_id FROM ok WHERE t_attrs IS DISTINCT FROM 'OBJECT'
UNION ALL SELECT export_id, rec_id, 'domain_not_object', entry_id FROM ok
  WHERE t_dom IS NOT NULL AND t_dom <> 'NULL' AND t_dom <> 'OBJECT'
