-- Every tick of the topic, typed.
WITH texts AS <<topic_texts>>, elements AS <<json_elements>>
FROM <<typed_elements>>
