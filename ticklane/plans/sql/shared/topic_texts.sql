-- Topic records with their text, which is null unless the value is UTF-8.
SELECT topic, msg_partition, msg_offset, msg_timestamp, TRY(decode(msg_value)) AS doc
FROM topic_records
