SELECT topic, partition, "offset", timestamp, key, value
FROM wire_messages WHERE topic = 'init_enriched'
