WITH recs AS (SELECT DISTINCT topic, partition_id, record_offset FROM ranking_records),
ledger AS (
  SELECT consumer, topic, partition_id, next_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY consumer, topic, partition_id
                                 ORDER BY committed_at DESC, commit_id DESC) AS rn
    FROM offset_commits) WHERE rn = 1
),
pos AS (SELECT topic, partition_id, next_offset FROM ledger WHERE consumer = 'offset-audit'),
read AS (
  SELECT r.* FROM recs r LEFT JOIN pos p USING (topic, partition_id)
  WHERE r.record_offset >= coalesce(p.next_offset, 0)
),
agg AS (SELECT topic, partition_id, max(record_offset) + 1 AS hi, count(*) AS n FROM read GROUP BY 1, 2)
SELECT coalesce(a.topic, p.topic) AS topic, coalesce(a.partition_id, p.partition_id) AS partition_id,
  coalesce(p.next_offset, 0)::BIGINT AS start_offset,
  coalesce(a.hi, p.next_offset, 0)::BIGINT AS next_offset,
  coalesce(a.n, 0)::BIGINT AS n_records
FROM agg a FULL OUTER JOIN pos p ON a.topic = p.topic AND a.partition_id = p.partition_id
