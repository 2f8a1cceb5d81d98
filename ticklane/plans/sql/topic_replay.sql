WITH texts AS <<topic_texts>>
SELECT topic, msg_partition, msg_offset, pos, readable, t_ms, symbol, close
FROM <<json_elements>>
