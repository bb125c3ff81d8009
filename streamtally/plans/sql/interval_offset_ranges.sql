WITH recs AS (SELECT DISTINCT topic, partition_id, record_offset, ts FROM ranking_records),
ranges AS (
  SELECT make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 10000000) + 10000000) % 10000000) AS interval_start, topic, partition_id,
    min(record_offset) AS from_offset, (max(record_offset) + 1) AS until_offset, count(*)::BIGINT AS n_records
  FROM recs GROUP BY 1, 2, 3
)
SELECT interval_start, topic, partition_id, from_offset, until_offset, n_records FROM ranges
