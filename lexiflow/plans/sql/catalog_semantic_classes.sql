-- Semantic class catalogue, numbered by code in code point order.
SELECT row_number() OVER (ORDER BY sem_code) AS seq, 'sem_' || sem_code AS id, sem_code AS code,
       sem_eng AS english, sem_dan AS danish, sem_kal AS kalaallisut
FROM semantic_classes
