-- needs: clean_lines
SELECT * EXCLUDE (source_file) FROM clean_lines
