-- Word class catalogue, numbered by code in code point order.
SELECT row_number() OVER (ORDER BY wc_class) AS seq, 'wc_' || wc_class AS id, wc_class AS code,
       wc_eng AS english, wc_dan AS danish, wc_kal AS kalaallisut
FROM word_classes
