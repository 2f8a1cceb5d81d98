SELECT t_ms, pos, symbol, close, raw_pairs, raw_text FROM <<normalized_elements>>
UNION ALL BY NAME
SELECT t_ms FROM <<classified_frames>> WHERE outcome = 'empty'
