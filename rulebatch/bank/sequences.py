"""Reports that depend on the order of a loan's installments.

Installment numbers are unique 32-bit integers, so blocks of 65,536 numbers split any loan into at
most 65,536 blocks of at most 65,536 rows. Rows are compared within each block, then block
boundaries are compared within each loan, which bounds the size of every window partition.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.functions.dates import is_unpaid_on
from rulebatch.functions.money import INSTALLMENT_TOTAL_TYPE, sum_or_zero
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts

_BLOCK_BITS = 16


def schedule_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find schedules that are unsafe to extend: numbering gaps, nulls or out-of-order dates."""
    installment_no = F.col("installment_no")
    due_on = F.col("due_on")
    block_window = Window.partitionBy("loan_id", "block").orderBy(installment_no)
    block_stats = (
        _assign_blocks(Extracts(spark, source)["installments"])
        .withColumn("due_before", F.lag(due_on).over(block_window))
        .groupBy("loan_id", "block")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(installment_no >= 1).alias("numbered"),
            F.max(installment_no).alias("last_no"),
            F.count_if(due_on <= F.col("due_before")).alias("breaks"),
            F.count_if(due_on.isNull() | F.isnull("amount")).alias("incomplete"),
            F.min_by(due_on, installment_no).alias("first_due"),
            F.max_by(due_on, installment_no).alias("last_due"),
            F.max(due_on).alias("latest_due"),
        )
    )
    previous_block_due = F.lag("last_due").over(
        Window.partitionBy("loan_id").orderBy("block")
    )
    breaks_between_blocks = F.count_if(F.col("first_due") <= F.col("due_before"))
    last_is_latest = F.max_by("last_due", "block") == F.max("latest_due")
    loan_stats = (
        block_stats.withColumn("due_before", previous_block_due)
        .groupBy("loan_id")
        .agg(
            F.sum("rows").alias("installment_count"),
            F.max("last_no").alias("last_no"),
            (F.greatest(F.max("last_no"), F.lit(0)) - F.sum("numbered")).alias(
                "missing_numbers"
            ),
            (F.sum("breaks") + breaks_between_blocks).alias("order_breaks"),
            F.sum("incomplete").alias("incomplete_rows"),
            F.coalesce(last_is_latest, F.lit(False)).alias("last_is_latest"),
        )
    )
    return loan_stats.where(
        F.greatest("missing_numbers", "order_breaks", "incomplete_rows") > 0
    )


@dated
def late_installment_streaks(
    spark: SparkSession, source: str, as_of: date | None = None, min_length: int = 3
) -> DataFrame:
    """Find runs of consecutive late installments, which flag clients who may need a deferral."""
    installment_no = F.col("installment_no")
    late_installments = _assign_blocks(Extracts(spark, source)["installments"]).where(
        (F.col("due_on") < as_of) & is_unpaid_on(F.col("due_on"))
    )
    # Gaps and islands: the installment number minus the row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("loan_id", "block").orderBy(installment_no)
    )
    block_runs = (
        late_installments.withColumn("run", installment_no.cast("bigint") - row_number)
        .groupBy("loan_id", "block", "run")
        .agg(
            F.min(installment_no).alias("first_no"),
            F.max(installment_no).alias("last_no"),
            F.count("*").alias("length"),
            F.count_if(F.isnull("paid_on")).alias("unpaid"),
            F.sum("amount").alias("amount"),
        )
    )
    # Only runs at a block boundary can span blocks. The rest stay partitioned by block.
    block_size = 2**_BLOCK_BITS
    at_boundary = (F.pmod("first_no", block_size) == 0) | (
        F.pmod("last_no", block_size) == block_size - 1
    )
    running_count = F.sum("length").over(
        Window.partitionBy("loan_id", "block").orderBy("last_no")
    )
    streaks = (
        block_runs.withColumn("block", F.when(~at_boundary, F.col("block")))
        .withColumn("run", F.col("last_no") - running_count)
        .groupBy("loan_id", "block", "run")
        .agg(
            F.min("first_no").alias("first_no"),
            F.max("last_no").alias("last_no"),
            F.sum("length").alias("length"),
            F.sum("unpaid").alias("unpaid_count"),
            sum_or_zero("amount", INSTALLMENT_TOTAL_TYPE).alias("streak_amount"),
        )
    )
    return streaks.where(F.col("length") >= min_length).drop("block", "run", "length")


def _assign_blocks(installments: DataFrame) -> DataFrame:
    return installments.withColumn("block", F.shiftright("installment_no", _BLOCK_BITS))
