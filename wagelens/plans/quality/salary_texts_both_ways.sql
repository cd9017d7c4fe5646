-- uses: repaired_salaries
SELECT {'id': posting_id, 'is_repaired': false} AS posting_id, salary FROM raw_postings
UNION ALL
SELECT {'id': posting_id, 'is_repaired': true}, repaired FROM raw_postings JOIN repaired_salaries ON salary = original
