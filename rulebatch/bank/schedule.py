"""The repayment schedule table, updated by both deferrals and payment postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.functions.dates import is_unpaid_on
from rulebatch.operators.keyed import latest_per_key
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.schemas import SCHEMAS
from rulebatch.sources.tables import Store, Table, TableSpec

INSTALLMENT_KEY = ("loan_id", "installment_no")
INSTALLMENT_COLUMNS = (*INSTALLMENT_KEY, "due_on", "amount", "paid_on", "paid_amount")

# Each installment records its latest posting so that older, late-arriving postings are ignored.
# added_by is the deferral request that added the installment, if any.
SCHEDULE = TableSpec(
    "schedule",
    f"{SCHEMAS['installments']}, posting_id bigint, posted_at timestamp_ntz, added_by bigint",
    keys=INSTALLMENT_KEY,
    sort_by=INSTALLMENT_KEY,
)

# An installment that is still unpaid this many days after its due date is in default.
DAYS_TO_DEFAULT = 90


def open_schedule(extracts: Extracts, store: Store) -> Table:
    """Return the schedule table, initializing it from the installments extract if it is missing."""
    table = store[SCHEDULE]
    if not table.exists():
        table.replace(extracts["installments"])
    return table


def read_current_schedule(extracts: Extracts, store: Store) -> DataFrame:
    """Read the schedule, falling back to the installments extract if the table is missing."""
    table = store[SCHEDULE]
    return table.read() if table.exists() else extracts["installments"].to(table.schema)


def get_last_installments(installments: DataFrame) -> DataFrame:
    """Return each loan's highest-numbered installment, which may not have the latest due date."""
    return latest_per_key(installments, ["loan_id"], ["installment_no"])


def defaulted_on() -> Column:
    """Return the date an installment went or will go into default, or null if paid before then."""
    deadline = F.date_add("due_on", DAYS_TO_DEFAULT)
    return F.when(is_unpaid_on(deadline), deadline)
