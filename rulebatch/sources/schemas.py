"""Declared schemas of the raw extracts."""

_PERSON_SCHEMA = (
    "check_digit string, first_name string, middle_name string, "
    "paternal_surname string, maternal_surname string"
)

SCHEMAS = {
    "code_lists": "list_name string, code int, code_name string",
    "bank_clients": f"client_id bigint, national_id bigint, {_PERSON_SCHEMA}, type_code int",
    "loans": (
        "loan_id bigint, client_id bigint, requested_on date, requested_amount bigint, "
        "product_code int, recorded_at timestamp_ntz"
    ),
    "installments": (
        "loan_id bigint, installment_no int, due_on date, amount decimal(18,3), "
        "paid_on date, paid_amount decimal(18,3)"
    ),
    "installment_postings": (
        "posting_id bigint, loan_id bigint, installment_no int, paid_on date, "
        "paid_amount decimal(18,3), posted_at timestamp_ntz"
    ),
    "deferral_requests": (
        "request_id bigint, loan_id bigint, n int, requested_at timestamp_ntz, reason string"
    ),
    "loan_file_lines": "line_id bigint, file_name string, line_text string",
    "employees": (
        f"employee_id bigint, national_id bigint, {_PERSON_SCHEMA}, hired_on date, born_on date, "
        "salary bigint, status_code int"
    ),
    "patients": f"national_id bigint, {_PERSON_SCHEMA}, born_on date",
    "doctors": f"national_id bigint, {_PERSON_SCHEMA}, unit_code int",
    "visits": (
        "visit_id bigint, patient_id bigint, doctor_id bigint, specialty_code int, "
        "visited_on date, recorded_at timestamp_ntz"
    ),
    "payments": "visit_id bigint, due_on date, paid_on date, recorded_at timestamp_ntz",
}

# Deduplication key for each extract with at-least-once delivery. Duplicates are always identical,
# so jobs can filter and project before deduplicating.
DEDUP_KEYS = {
    "loans": "loan_id",
    "installment_postings": "posting_id",
    "deferral_requests": "request_id",
    "visits": "visit_id",
    "payments": "visit_id",
}

# (source date column, partition column) for each extract that may be partitioned by year.
YEAR_COLUMNS = {
    "loans": ("requested_on", "requested_year"),
    "visits": ("visited_on", "visited_year"),
    "payments": ("paid_on", "paid_year"),
}
