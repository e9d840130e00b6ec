-- Published entries naming a word class, valence frame, semantic class or domain their export lacks.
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
