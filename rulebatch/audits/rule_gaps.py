"""Audit of input values that the business rules do not cover."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.deferral import DeferralRules, pending_decisions
from rulebatch.clinic.fines import FineRules, prior_year_fines
from rulebatch.clinic.roster import RosterRules, prior_year_postings
from rulebatch.functions.rows import explode_rows
from rulebatch.operators.keyed import union_all
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.staff.credentials import CredentialRules, get_eligible_employees


@dated
def rule_gap_report(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    deferral_rules: DeferralRules = DeferralRules(),
    fine_rules: FineRules = FineRules(),
    credential_rules: CredentialRules = CredentialRules(),
    roster_rules: RosterRules = RosterRules(),
) -> DataFrame:
    """Report the input values each rule does not cover and the number of result rows affected."""
    extracts = Extracts(spark, source)
    is_factor_missing = (F.col("rows_added") > 0) & F.isnull("factor")
    covered_statuses = [
        code for codes, _ in credential_rules.surname_positions for code in codes
    ]
    gaps = [
        _find_rule_gaps(
            pending_decisions(extracts, as_of, deferral_rules),
            deferral_factor=(is_factor_missing, "product_code"),
        ),
        _find_rule_gaps(
            prior_year_fines(extracts, as_of, fine_rules),
            daily_rate=(F.isnull("daily_rate"), "specialty_code"),
            age_factor=(F.isnull("age_factor"), "age"),
        ),
        _find_rule_gaps(
            get_eligible_employees(extracts),
            surname_letters=(
                ~F.col("status_code").isin(covered_statuses),
                "status_code",
            ),
        ),
        _find_rule_gaps(
            prior_year_postings(extracts, as_of, roster_rules),
            destination=(F.isnull("destination"), "unit_code"),
        ),
    ]
    return (
        union_all(gaps)
        .groupBy("rule", "input_value")
        .agg(F.count("*").alias("affected_rows"))
    )


def _find_rule_gaps(results: DataFrame, **rules: tuple[Column, str]) -> DataFrame:
    """Return one row per result and rule with a gap. Each rule is (gap condition, input column)."""
    gap_exprs = (
        (F.when(is_gap, name), input_col) for name, (is_gap, input_col) in rules.items()
    )
    return results.select(explode_rows(*gap_exprs).alias("rule", "input_value")).dropna(
        subset="rule"
    )
