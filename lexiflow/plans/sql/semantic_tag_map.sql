-- Text tag of every usable semantic class code, and the one code per tag used for reading tags back.
WITH c AS (SELECT sem_code AS code, sem_eng, lower(sem_code) LIKE 'v.%' AS verbal FROM semantic_classes),
plain AS (SELECT code FROM c WHERE NOT verbal),
words AS (
  SELECT code, verbal,
         CASE WHEN NOT verbal THEN code
              WHEN starts_with(sem_eng, ':') THEN regexp_extract(sem_eng, '^:([^\s,]*)', 1) END AS word
  FROM c WHERE code <> 'UNK'),
tags AS (
  SELECT code, verbal,
         CASE WHEN verbal AND word IN (SELECT code FROM plain) THEN 'v' || word ELSE word END AS tag
  FROM words WHERE word IS NOT NULL AND word <> '')
SELECT code, tag,
       row_number() OVER (PARTITION BY tag ORDER BY verbal DESC, code DESC) = 1 AS is_reverse_choice
FROM tags
