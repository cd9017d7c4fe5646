-- uses: upsert_cleaned_postings
SELECT * FROM upsert_cleaned_postings
