SELECT * EXCLUDE (file_format) FROM $feed_lines WHERE file_format = 'csv'
