"""Tests for column expressions. All national ids are synthetic."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from rulebatch.functions import dates, money, text
from tests.brute_force import next_month
from tests.support import collect_by_key, create_df, rows


def test_step_months_matches_adding_one_month_at_a_time(spark):
    # Five years around an ordinary leap year, and five around 2100, which has no leap day.
    start_dates = [
        date(year, 1, 1) + timedelta(i) for year in (2022, 2098) for i in range(5 * 366)
    ]
    expected = []
    for start in (day for day in start_dates if day.day >= 27 or day.day == 1):
        day = start
        for steps in range(40):
            expected.append((start, steps, day))
            day = next_month(day)
    input_df = create_df(
        spark, "start date, steps int", [case[:2] for case in expected]
    )
    result = input_df.withColumn(
        "day", dates.step_months(F.col("start"), F.col("steps"))
    )
    assert rows(result) == expected


def test_whole_years_includes_anniversary_and_truncates_toward_zero(spark):
    expected = {
        date(2015, 3, 15): 10,
        date(2015, 3, 16): 9,
        date(2026, 3, 14): 0,
        date(2026, 3, 15): -1,
        None: None,
    }
    input_df = create_df(spark, "start date", [[start] for start in expected])
    result = input_df.withColumn("years", dates.whole_years("start", date(2025, 3, 15)))
    assert collect_by_key(result, "start", "years") == expected


def test_leap_day_birthday_falls_on_february_28_in_non_leap_year(spark):
    years = dates.whole_years(F.lit(date(2020, 2, 29)), date(2021, 2, 28))
    assert rows(spark.range(1).select(years)) == [(1,)]


def test_month_arithmetic_on_process_dates():
    assert dates.month_start(date(2025, 3, 15), -3) == date(2024, 12, 1)
    assert dates.month_end(date(2024, 3, 15), -1) == date(2024, 2, 29)
    assert dates.shift_months(date(2025, 3, 31), -1) == date(2025, 2, 28)


def test_id_labels_are_padded_but_never_truncated(spark):
    expected = [
        (None, "5", "-5", "-5"),
        (123, None, "         123-", " 00.000.123-"),
        (7654321, "K", "   7.654.321-K", " 07.654.321-K"),
        (12345678, "5", "  12.345.678-5", " 12.345.678-5"),
        (1234567890123, "k", "1.234.567.890.123-k", " 1.234.567.890.123-k"),
    ]
    input_df = create_df(
        spark, "national_id bigint, check_digit string", [row[:2] for row in expected]
    )
    result = input_df.withColumns(
        {"blank": text.blank_padded_id(), "zero": text.zero_padded_id()}
    )
    assert rows(result) == expected


def test_out_of_bounds_text_slice_is_null(spark):
    input_df = create_df(spark, "word string", [[""], ["ab"], ["a\U00020b9fc"]])
    result = input_df.withColumns(
        {
            "end": text.text_slice("word", -3, 3),
            "letters": text.chars_at("word", -3, -2),
        }
    )
    assert collect_by_key(result, "word", "end", "letters") == {
        "": (None, ""),
        "ab": (None, "a"),
        "a\U00020b9fc": ("a\U00020b9fc", "a\U00020b9f"),
    }


def test_compound_interest_rounds_each_step_and_returns_null_on_overflow(spark):
    def compute_expected(amount, factor, periods):
        for _ in range(min(periods, 20_000)):
            amount = (amount * factor).quantize(Decimal("0.001"), ROUND_HALF_UP)
            if abs(amount) >= 10**15:
                return None
        return amount

    cases = [
        (Decimal(amount), Decimal(factor), periods)
        for amount in ("0", "0.099", "0.1", "-0.1", "105555", "999999999999999")
        for factor in ("1", "1.005", "1.02")
        for periods in (0, 1, 2, 1159, 1160, 1161, 7300, 7500, 10**12)
    ]
    input_df = create_df(
        spark, "amount decimal(18,3), factor decimal(5,3), times bigint", cases
    )
    actual = rows(
        input_df.withColumn(
            "result", money.apply_compound_interest(*map(F.col, input_df.columns))
        )
    )
    assert actual == sorted((*case, compute_expected(*case)) for case in cases)
