-- Valence frame catalogue, numbered by frame id.
SELECT row_number() OVER (ORDER BY val_id) AS seq, 'val_' || val_id::VARCHAR AS id, val_code AS code,
       val_eng AS english, val_dan AS danish, val_kal AS kalaallisut
FROM valence_frames
