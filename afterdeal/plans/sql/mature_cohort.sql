-- uses: acquisition_date_audit
SELECT DISTINCT deal_id
FROM acquisition_date_audit
WHERE deal_date < DATE '2017-03-01'
