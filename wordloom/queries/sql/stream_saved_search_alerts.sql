SELECT DISTINCT search_id, file_id, line_no, file_name
FROM split_lines JOIN searches
  ON list_contains(words, wanted[1]) AND list_has_all(words, wanted)
 AND NOT list_has_any(words, unwanted)
