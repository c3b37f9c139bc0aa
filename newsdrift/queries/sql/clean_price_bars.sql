-- uses: checked_lines
SELECT * EXCLUDE (fetched_at) FROM checked_lines
