-- uses: cleaned_records
SELECT * EXCLUDE (load_no) FROM cleaned_records
