WITH recs AS (
  SELECT DISTINCT topic, partition_id, record_offset, ts FROM ranking_records
),
seen AS (
  SELECT DISTINCT b.batch_at, r.* FROM batch_reads b JOIN recs r ON b.topic = r.topic AND b.partition_id = r.partition_id
    AND r.record_offset >= b.from_offset AND r.record_offset < b.until_offset
),
newest AS (
  SELECT batch_at, count(*) AS n_records, max(ts) AS newest_ts FROM seen GROUP BY batch_at
)
SELECT batch_at, n_records, newest_ts, CAST(floor((epoch_us(batch_at) - epoch_us(newest_ts)) / 1000000.0) AS BIGINT) AS lag_s FROM newest
