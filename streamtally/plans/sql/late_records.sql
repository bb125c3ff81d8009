WITH recs AS (SELECT DISTINCT topic, partition_id, record_offset, ts FROM ranking_records),
w AS (
  SELECT *, max(epoch_us(ts)) OVER (PARTITION BY topic, partition_id ORDER BY record_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM recs
)
SELECT topic, partition_id, record_offset, timezone('UTC', ts) AS ts,
  CAST((prior_max - epoch_us(ts)) / 1000000 AS DOUBLE) AS lateness_seconds
FROM w WHERE prior_max - epoch_us(ts) > CAST(3600000000 AS BIGINT)
