-- Missing and duplicate keys in the four published catalogues of each export.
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
