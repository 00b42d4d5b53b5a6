-- Each distinct booking once.
SELECT DISTINCT * EXCLUDE (src_seq, batch_id) FROM raw_production
