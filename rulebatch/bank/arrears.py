"""Loan arrears analysis: aging, monthly roll rates, projections and vintage curves."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.bank.schedule import defaulted_on
from rulebatch.functions.dates import (
    month_end,
    month_index,
    month_start,
    is_unpaid_on,
    year_start,
)
from rulebatch.functions.money import INSTALLMENT_TOTAL_TYPE, sum_or_zero
from rulebatch.functions.rows import explode_rows
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts

# Open loan states, indexed by number of overdue installments. The last covers three or more.
OPEN_STATES = ("current", "behind_1", "behind_2", "behind_3")
STATES = (*OPEN_STATES, "closed")

# Aging buckets, keyed by maximum days past due (inclusive).
AGING_BUCKETS = {0: "current", 30: "1-30", 60: "31-60", 90: "61-90"}


def compute_arrears_by_loan(installments: DataFrame, as_of: date) -> DataFrame:
    """Compute the outstanding amount, overdue amount and days past due for each open loan."""
    is_overdue = F.col("due_on") < as_of
    return (
        installments.where(is_unpaid_on(as_of))
        .groupBy("loan_id")
        .agg(
            sum_or_zero("amount", INSTALLMENT_TOTAL_TYPE).alias("open_amount"),
            sum_or_zero(
                F.when(is_overdue, F.col("amount")), INSTALLMENT_TOTAL_TYPE
            ).alias("overdue_amount"),
            F.count_if(is_overdue).alias("overdue_count"),
            F.greatest(F.datediff(F.lit(as_of), F.min("due_on")), F.lit(0)).alias(
                "days_past_due"
            ),
        )
    )


@dated
def loan_arrears_aging(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Age each open loan by its oldest overdue installment, with open and overdue amounts."""
    extracts = Extracts(spark, source)
    loan_arrears = compute_arrears_by_loan(extracts["installments"], as_of)
    buckets = (
        F.when(F.col("days_past_due") <= max_days, name)
        for max_days, name in AGING_BUCKETS.items()
    )
    return loan_arrears.join(
        extracts["loans"].dropDuplicates(["loan_id"]), "loan_id", "left"
    ).select(
        "loan_id",
        "client_id",
        "product_code",
        *loan_arrears.columns[1:],
        F.coalesce(*buckets, F.lit("over_90")).alias("bucket"),
    )


def count_monthly_transitions(installments: DataFrame, as_of: date) -> DataFrame:
    """Count loans by ``from_state`` and ``to_state`` for each ``month_end`` of the prior year.

    A loan's state is null until its first installment is due. All thirteen month-end states are
    computed as columns in one pass, which avoids exploding installments by month.
    """
    month_ends = [month_end(year_start(as_of, -1), offset) for offset in range(-1, 12)]
    loan_summary = (
        installments.dropna(subset="due_on")
        .groupBy("loan_id")
        .agg(
            F.min("due_on").alias("first_due_on"),
            F.max(F.coalesce("paid_on", F.lit(date.max))).alias("closed_on"),
            *(
                F.count_if((F.col("due_on") <= cutoff) & is_unpaid_on(cutoff)).alias(
                    f"overdue_{i}"
                )
                for i, cutoff in enumerate(month_ends)
            ),
        )
    )
    open_states = F.lit(list(OPEN_STATES))
    max_state_index = F.lit(len(OPEN_STATES) - 1)
    states = loan_summary.select(
        *(
            F.when(F.col("first_due_on") > cutoff, None)
            .when(F.col("closed_on") <= cutoff, "closed")
            .otherwise(open_states[F.least(f"overdue_{i}", max_state_index)])
            .alias(f"state_{i}")
            for i, cutoff in enumerate(month_ends)
        )
    )
    transition_exprs = (
        (F.lit(month_ends[i]), f"state_{i - 1}", f"state_{i}")
        for i in range(1, len(month_ends))
    )
    transitions = states.select(
        explode_rows(*transition_exprs).alias("month_end", "from_state", "to_state")
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("loan_count")
    )


@dated
def arrears_roll_rates(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute monthly roll rates between arrears states for open loans over the prior year."""
    transitions = count_monthly_transitions(
        Extracts(spark, source)["installments"], as_of
    )
    from_state_total = F.sum("loan_count").over(
        Window.partitionBy("month_end", "from_state")
    )
    open_transitions = transitions.where(F.col("from_state") != "closed")
    return open_transitions.withColumn("share", F.col("loan_count") / from_state_total)


@dated
def arrears_projection(
    spark: SparkSession, source: str, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Project arrears states from year end using a Markov chain of the prior year's roll rates."""
    transitions = count_monthly_transitions(
        Extracts(spark, source)["installments"], as_of
    )

    def count_loans_by_state(condition: Column) -> Column:
        """Aggregate the matching transitions into an array of loan counts by ``to_state``."""
        counts = (
            F.when(condition & (transitions.to_state == s), transitions.loan_count)
            for s in STATES
        )
        return F.array(*(sum_or_zero(count, "double") for count in counts))

    def compute_transition_probabilities(state: str) -> Column:
        """Return a state's transition matrix row. Closed and unobserved states are absorbing."""
        identity_row = F.lit([float(to_state == state) for to_state in STATES])
        if state == "closed":
            return identity_row
        is_from_state = transitions.from_state == state
        from_state_total = F.sum(F.when(is_from_state, transitions.loan_count))
        probabilities = F.transform(
            count_loans_by_state(is_from_state), lambda count: count / from_state_total
        )
        return F.when(from_state_total > 0, probabilities).otherwise(identity_row)

    def advance_one_month(loan_counts: Column, _: Column) -> Column:
        indexes = range(len(STATES))
        matrix = F.col("chances")
        return F.array(
            *(sum(loan_counts[i] * matrix[i][j] for i in indexes) for j in indexes)
        )

    markov_chain = transitions.agg(
        count_loans_by_state(
            transitions.month_end == month_end(year_start(as_of), -1)
        ).alias("start"),
        F.array(*map(compute_transition_probabilities, STATES)).alias("chances"),
    )
    expected_counts = F.aggregate(
        F.array_repeat(F.lit(0), F.col("months_ahead")), "start", advance_one_month
    )
    counts_by_state = F.explode(F.map_from_arrays(F.lit(list(STATES)), expected_counts))
    horizons = markov_chain.withColumn(
        "months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months)))
    )
    return horizons.select(
        "months_ahead", counts_by_state.alias("loan_state", "expected_loans")
    )


@dated
def loan_vintage_curves(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute cumulative default rates by monthly cohort and loan age, for completed months."""
    extracts = Extracts(spark, source)
    defaults = (
        extracts["installments"]
        .where(defaulted_on() < month_start(as_of))
        .groupBy("loan_id")
        .agg(F.min(defaulted_on()).alias("defaulted_on"))
    )
    age_at_default = month_index("defaulted_on") - month_index("requested_on")
    counts_by_age = (
        extracts["loans"]
        .where(F.col("requested_on") < month_start(as_of))
        .dropDuplicates(["loan_id"])
        .join(defaults, "loan_id", "left")
        .groupBy(
            F.trunc("requested_on", "month").alias("cohort"),
            F.when(age_at_default < 0, 0).otherwise(age_at_default).alias("age"),
        )
        .count()
    )
    new_defaults = F.collect_list(F.when(F.isnotnull("age"), F.struct("age", "count")))
    cohorts = counts_by_age.groupBy("cohort").agg(
        F.sum("count").alias("loan_count"),
        F.map_from_entries(new_defaults).alias("new_defaults"),
    )
    max_age_months = month_index(F.lit(as_of)) - 1 - month_index("cohort")
    cumulative_defaults = F.sum(
        F.coalesce(F.try_element_at("new_defaults", "age_months"), F.lit(0))
    ).over(Window.partitionBy("cohort").orderBy("age_months"))
    return (
        cohorts.withColumn(
            "age_months", F.explode(F.sequence(F.lit(0), max_age_months))
        )
        .select(
            "cohort", "age_months", "loan_count", cumulative_defaults.alias("defaulted")
        )
        .withColumn("default_rate", F.col("defaulted") / F.col("loan_count"))
    )
