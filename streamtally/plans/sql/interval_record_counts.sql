WITH recs AS (SELECT DISTINCT topic, partition_id, record_offset, ts FROM ranking_records)
SELECT make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 10000000) + 10000000) % 10000000) AS interval_start, count(*)::BIGINT AS n_records FROM recs GROUP BY 1
