WITH per_record AS (
  SELECT topic, partition_id, record_offset, count(*) AS n FROM ranking_records GROUP BY 1, 2, 3
)
SELECT topic, partition_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_records, sum(n - 1)::BIGINT AS n_copies
FROM per_record GROUP BY 1, 2
