SELECT topic, len(sizes) AS messages, sizes[1] AS min_bytes,
       sizes[(50 * messages + 99) // 100] AS p50_bytes,
       sizes[(95 * messages + 99) // 100] AS p95_bytes,
       sizes[(99 * messages + 99) // 100] AS p99_bytes,
       sizes[-1] AS max_bytes
FROM (SELECT topic, list_sort(list(octet_length(value))) AS sizes
      FROM topic_messages WHERE value IS NOT NULL GROUP BY topic)
