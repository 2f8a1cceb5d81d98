-- Merging batch by batch ends in the same table as one full build.
WITH ticks AS <<table_ticks>>
FROM <<training_rows>>
