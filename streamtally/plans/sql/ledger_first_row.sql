WITH ledger AS (
  SELECT consumer, topic, partition_id, next_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY consumer, topic, partition_id
                                 ORDER BY committed_at DESC, commit_id DESC) AS rn
    FROM offset_commits) WHERE rn = 1
)
SELECT consumer, topic, partition_id, next_offset FROM ledger
WHERE consumer = 'rank-stats' AND topic = 'video-rank' ORDER BY partition_id LIMIT 1
