-- uses: valid_postings
SELECT *
FROM valid_postings
QUALIFY row_number() OVER (
    PARTITION BY practice, measure, month_start ORDER BY posted_at DESC, posting_id DESC
) = 1
