SELECT shard, line FROM list_lines WHERE shard BETWEEN 0 AND 19
