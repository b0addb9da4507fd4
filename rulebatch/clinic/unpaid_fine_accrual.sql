-- uses: priced_bills
SELECT national_id, count(*) AS overdue_bills, min(due_on) AS oldest_due_on,
    count(*) FILTER (daily_rate IS NULL OR age_factor IS NULL) AS unpriced_bills,
    sum((DATE '2025-03-15' - due_on) * daily_rate * age_factor) AS accrued_fines
FROM priced_bills
WHERE due_on < DATE '2025-03-15' AND (paid_on IS NULL OR paid_on > DATE '2025-03-15')
GROUP BY national_id
