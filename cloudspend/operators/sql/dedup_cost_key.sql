SELECT * EXCLUDE (key_no, place) FROM {{ranked_records}} WHERE place = 1
