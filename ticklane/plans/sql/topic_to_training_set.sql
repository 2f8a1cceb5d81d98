WITH ticks AS <<topic_ticks>>
FROM <<training_rows>>
