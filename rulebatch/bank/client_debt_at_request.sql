-- uses: unique_loans
SELECT l.loan_id, l.client_id, count(DISTINCT e.loan_id) AS earlier_loans,
    count(DISTINCT e.loan_id) FILTER (e.requested_on >= l.requested_on - 365) AS recent_loans,
    coalesce(sum(amount) FILTER (paid_on IS NULL OR paid_on >= l.requested_on), 0) AS open_debt
FROM unique_loans l
LEFT JOIN unique_loans e ON e.client_id = l.client_id AND e.requested_on < l.requested_on
LEFT JOIN installments i ON i.loan_id = e.loan_id
WHERE l.client_id IS NOT NULL AND l.requested_on IS NOT NULL
GROUP BY l.loan_id, l.client_id
