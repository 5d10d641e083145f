-- uses: valid_postings
WITH openings AS (
    SELECT * FROM valid_postings
    WINDOW figure AS (PARTITION BY practice, measure, month_start ORDER BY posted_at, posting_id)
    QUALIFY row_number() OVER figure = 1 OR amount IS DISTINCT FROM lag(amount) OVER figure
)
SELECT practice, measure, month_start, (row_number() OVER versions)::INT AS version_no,
       posting_id, amount, posted_at AS valid_from, lead(posted_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY practice, measure, month_start ORDER BY posted_at, posting_id)
