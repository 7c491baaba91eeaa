-- Expression: the strings of the JSON array in topic_categories.
[element ->> '$'
 FOR element IN json_extract(CASE WHEN json_valid(topic_categories) THEN topic_categories ELSE '[]' END, '$[*]')
 IF json_type(element) = 'VARCHAR']
