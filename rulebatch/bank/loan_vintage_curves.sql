-- uses: unique_loans
WITH defaults AS (
    SELECT loan_id, min(due_on + 90) AS defaulted_on
    FROM installments
    WHERE paid_on IS NULL OR paid_on > due_on + 90
    GROUP BY loan_id
), ages AS (
    SELECT date_trunc('month', requested_on)::DATE AS cohort, defaulted_on,
        unnest(range(date_diff('month', requested_on, DATE '2025-03-01')))::INT AS age_months
    FROM unique_loans
    LEFT JOIN defaults USING (loan_id)
    WHERE requested_on <= DATE '2025-02-28'
)
SELECT cohort, age_months, count(*) AS loan_count,
    count(*) FILTER (defaulted_on <= last_day(cohort + to_months(age_months))) AS defaulted,
    defaulted / loan_count AS default_rate
FROM ages
GROUP BY cohort, age_months
