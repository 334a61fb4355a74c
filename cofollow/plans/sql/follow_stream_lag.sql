WITH folded AS (SELECT msg_partition, max(msg_offset) AS folded_offset FROM graph_commits GROUP BY 1),
msgs AS (SELECT msg_partition, msg_offset, CAST(msg_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS msg_ts FROM relation_messages)
SELECT m.msg_partition, f.folded_offset, max(msg_ts) FILTER (msg_offset <= folded_offset) AS folded_ts,
       max(msg_offset) AS newest_offset, max(msg_ts) AS newest_ts,
       count(DISTINCT msg_offset) FILTER (folded_offset IS NULL OR msg_offset > folded_offset) AS records_behind
FROM msgs m LEFT JOIN folded f ON m.msg_partition = f.msg_partition GROUP BY 1, 2
