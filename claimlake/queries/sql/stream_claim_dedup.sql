SELECT DISTINCT * EXCLUDE (snapshot_batch) FROM carrier
