-- Staged verdict per export: missing datasets and structural faults first, references only when clean.
WITH counts AS (
  SELECT export_id,
         count(*) FILTER (WHERE dataset = 'lexicon') AS n_entries,
         count(*) FILTER (WHERE dataset = 'word_classes') AS n_word_classes,
         count(*) FILTER (WHERE dataset = 'semantic_classes') AS n_semantic_classes,
         count(*) FILTER (WHERE dataset = 'valence_frames') AS n_valence_frames,
         count(*) FILTER (WHERE dataset = 'domains') AS n_domains
  FROM export_records GROUP BY export_id),
entry_faults AS (
  SELECT export_id, count(*) AS n FROM (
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
  ) WHERE rule <> 'no_entries' GROUP BY export_id),
key_faults AS (
  SELECT export_id, count(*) AS n FROM (
WITH r AS (
  SELECT export_id, dataset, rec_id,
         CASE WHEN json_valid(body) THEN json(body) END AS v,
         CASE WHEN dataset IN ('word_classes', 'semantic_classes') THEN 'code' ELSE 'id' END AS key_field
  FROM export_records WHERE dataset IN ('word_classes', 'semantic_classes', 'valence_frames', 'domains')),
k AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_type(v) = 'OBJECT' THEN json_extract(v, '$."' || key_field || '"') END AS key
  FROM r),
f AS (
  SELECT *, key IS NULL OR json_type(key) = 'NULL' OR key::VARCHAR IN ('""', '0', '0.0', 'false', '[]', '{}')
            OR coalesce(json_type(key) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(key::VARCHAR AS DOUBLE) = 0, false) AS falsy
  FROM k)
SELECT export_id, dataset, rec_id, 'missing_key' AS rule, NULL::VARCHAR AS key_value FROM f WHERE falsy
UNION ALL
SELECT export_id, dataset, rec_id, 'duplicate_key', key_value FROM (
  SELECT export_id, dataset, rec_id, key::VARCHAR AS key_value,
         row_number() OVER (PARTITION BY export_id, dataset, key::VARCHAR ORDER BY rec_id) AS n
  FROM f WHERE NOT falsy) WHERE n > 1
  ) GROUP BY export_id),
reference_faults AS (
  SELECT export_id, count(*) AS n FROM (
WITH p AS (
  SELECT export_id, rec_id, dataset, json(body) AS v FROM export_records
  WHERE json_valid(body) AND json_type(json(body)) = 'OBJECT'),
known AS (
  SELECT export_id, 'word_classes' AS what, json_extract(v, '$.code')::VARCHAR AS value
    FROM p WHERE dataset = 'word_classes' AND json_extract(v, '$.code') IS NOT NULL
  UNION SELECT export_id, 'valence_frames', json_extract(v, '$.code')::VARCHAR
    FROM p WHERE dataset = 'valence_frames' AND json_extract(v, '$.code') IS NOT NULL
  UNION SELECT export_id, 'semantic_classes', json_extract(v, '$.code')::VARCHAR
    FROM p WHERE dataset = 'semantic_classes' AND json_extract(v, '$.code') IS NOT NULL
  UNION SELECT export_id, 'domains', json_extract(v, '$.id')::VARCHAR
    FROM p WHERE dataset = 'domains' AND json_extract(v, '$.id') IS NOT NULL),
e AS (
  SELECT export_id, rec_id, v, coalesce(json_extract(v, '$.id')::VARCHAR, '?') AS entry_id
  FROM p WHERE dataset = 'lexicon'),
found AS (
  SELECT export_id, rec_id, entry_id, 'unknown_word_class' AS rule, 'word_classes' AS what,
         coalesce(json_extract(v, '$.word_class')::VARCHAR, 'null') AS value FROM e
  UNION ALL
  SELECT export_id, rec_id, entry_id, 'unknown_valence', 'valence_frames', json_extract(v, '$.valence')::VARCHAR
    FROM e WHERE json_extract(v, '$.valence') IS NOT NULL AND json_type(json_extract(v, '$.valence')) <> 'NULL'
  UNION ALL
  SELECT export_id, rec_id, entry_id, 'unknown_semantic_class', 'semantic_classes', unnest(
           CAST(json_extract(v, '$.semantic_classes') AS JSON[]))::VARCHAR
    FROM e WHERE json_type(json_extract(v, '$.semantic_classes')) = 'ARRAY'
  UNION ALL
  SELECT export_id, rec_id, entry_id, 'unknown_domain', 'domains',
         coalesce(json_extract(v, '$.domain.id')::VARCHAR, 'null')
    FROM e WHERE json_type(json_extract(v, '$.domain')) = 'OBJECT')
SELECT f.export_id, f.rec_id, f.entry_id, f.rule, f.value FROM found f
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.export_id = f.export_id AND k.what = f.what AND k.value = f.value)
  ) GROUP BY export_id),
staged AS (
  SELECT c.*,
         (c.n_entries = 0)::BIGINT + (c.n_word_classes = 0)::BIGINT + (c.n_semantic_classes = 0)::BIGINT
           + (c.n_valence_frames = 0)::BIGINT + (c.n_domains = 0)::BIGINT AS n_missing,
         coalesce(ef.n, 0) + coalesce(kf.n, 0) AS n_faults, coalesce(rf.n, 0) AS n_ref
  FROM counts c
  LEFT JOIN entry_faults ef ON ef.export_id = c.export_id
  LEFT JOIN key_faults kf ON kf.export_id = c.export_id
  LEFT JOIN reference_faults rf ON rf.export_id = c.export_id)
SELECT export_id, n_missing, n_missing + n_faults AS n_structural,
       CASE WHEN n_missing + n_faults = 0 THEN n_ref ELSE 0 END AS n_reference,
       n_missing + n_faults + CASE WHEN n_missing + n_faults = 0 THEN n_ref ELSE 0 END = 0 AS valid,
       n_entries, n_word_classes, n_semantic_classes, n_valence_frames, n_domains
FROM staged
