SELECT loan_id, count(*) AS installment_count, max(installment_no) AS last_no,
    greatest(last_no, 0) - count(*) FILTER (installment_no >= 1) AS missing_numbers,
    count(*) FILTER (due_on <= due_before) AS order_breaks,
    count(*) FILTER (due_on IS NULL OR amount IS NULL) AS incomplete_rows,
    coalesce(last(due_on ORDER BY installment_no) = max(due_on), FALSE) AS last_is_latest
FROM (
    SELECT *, lag(due_on) OVER (PARTITION BY loan_id ORDER BY installment_no) AS due_before
    FROM installments
)
GROUP BY loan_id
HAVING missing_numbers + order_breaks + incomplete_rows > 0
