-- uses: export_dataset
SELECT degree_label, count(*) AS n_postings, n_postings / (SELECT count(*) FROM clean_postings) AS posting_share,
    row_number() OVER (ORDER BY n_postings DESC, degree_label)::INT AS rank_no
FROM export_dataset
GROUP BY degree_label
