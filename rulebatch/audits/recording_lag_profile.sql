WITH lags(table_name, row_key, days) AS (
    SELECT 'loans', loan_id, recorded_at::DATE - requested_on FROM loans
    UNION SELECT 'installment_postings', posting_id, posted_at::DATE - paid_on
    FROM installment_postings
    UNION SELECT 'visits', visit_id, recorded_at::DATE - visited_on FROM visits
    UNION SELECT 'payments', visit_id, recorded_at::DATE - paid_on FROM payments
), counts AS (
    SELECT table_name, greatest(days, 0)::INT AS lag_days, count(*) AS row_count
    FROM lags
    WHERE days IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(row_count) OVER (feed ORDER BY lag_days) / sum(row_count) OVER feed AS share_recorded
FROM counts
WINDOW feed AS (PARTITION BY table_name)
