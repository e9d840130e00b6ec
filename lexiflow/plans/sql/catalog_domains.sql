-- Subject domain catalogue, numbered by domain id.
SELECT row_number() OVER (ORDER BY dom_id) AS seq, 'dom_' || dom_id::VARCHAR AS id, dom_code AS code,
       dom_eng AS english, dom_dan AS danish, dom_kal AS kalaallisut
FROM subject_domains
