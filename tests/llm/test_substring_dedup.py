import random
import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rulebatch.llm import queries
from rulebatch.llm.count_min import CountMin, SketchShape
from rulebatch.llm.substring_dedup import WindowSettings, remove_repeated_passages
from rulebatch.specs import sql_for
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    sort_rows,
    physical_plan,
    rows,
    count_shuffled_rows,
)


def brute_force_dedup(corpus, window_size):
    def extract_windows(text):
        words = (text or "").encode().split()
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    counts = Counter(window for _, text in corpus for window in extract_windows(text))
    results = []
    for doc_id, text in corpus:
        leading_whitespace, *words = re.findall(r"\A\s*|\S+\s*", text or "", re.ASCII)
        starts = [
            i for i, window in enumerate(extract_windows(text)) if counts[window] > 1
        ]
        removed_indices = {start + i for start in starts for i in range(window_size)}
        deduped_text = leading_whitespace + "".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        spans = [run[0] for run in runs], [run[-1] + 1 for run in runs]
        results.append(
            (doc_id, text and deduped_text, len(words), len(removed_indices), *spans)
        )
    return sort_rows(results)


def collect_results(result):
    span_cols = "removed.start", "removed.end"
    return rows(result.select("doc_id", "text", "n_words", "n_removed", *span_cols))


def test_removal_shuffles_only_documents_with_duplicate_passages(spread_spark):
    # All documents have a window with the same anchor, but only ten share the full window.
    corpus = [(i, f"a b c d e f {'shared' if i < 10 else i}") for i in range(500)]
    result = remove_repeated_passages(
        documents(spread_spark, corpus), WindowSettings(7, 1)
    )
    assert collect_results(result) == brute_force_dedup(corpus, 7)
    assert count_shuffled_rows(result, "row") == 10


def test_removes_repeated_passages_from_known_examples(spark):
    cases = {
        1: ("a b c d", "d"),
        2: (" x\na\tb  c\n\ny ", " x\ny "),
        3: ("A b c", "A b c"),
        4: ("p q r s p q r", "s "),
        5: ("z z z z", ""),
        6: ("y y y", "y y y"),
        7: ("k l", "k l"),
        8: ("m k l m", "m k l m"),
        # This output equals the next document, but duplicates are only detected in the input.
        9: ("u a b c v w", "u v w"),
        10: ("u v w", "u v w"),
    }
    docs_df = documents(spark, [(i, text) for i, (text, _) in cases.items()]).coalesce(
        1
    )
    result = collect_by_key(
        remove_repeated_passages(docs_df, WindowSettings(3, 2)), "doc_id", "text"
    )
    assert result == {i: expected for i, (_, expected) in cases.items()}


@pytest.mark.parametrize(
    "windows",
    [
        WindowSettings(9, 4, SketchShape(2, 512, 100)),
        WindowSettings(8, 12, SketchShape(1, 8)),
    ],
    ids=["many shards", "saturated sketch"],
)
def test_matches_brute_force_on_repetitive_skewed_corpus(spread_spark, windows):
    rng = random.Random(1)
    passage = f" {generate_text(0, 20)} "

    def generate_words():
        return " ".join(rng.choices(["a", "b", "é\n"], k=rng.randrange(20)))

    corpus = [
        (i, generate_words() + (" " if i % 3 else passage) + generate_words())
        for i in range(300)
    ]
    result = remove_repeated_passages(documents(spread_spark, corpus), windows)
    assert collect_results(result) == brute_force_dedup(corpus, windows.words)


@pytest.mark.parametrize("corpus", [edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_input(spark, corpus):
    docs_df = with_clashing_columns(documents(spark, corpus)).withColumn(
        "n_words", F.lit("extra")
    )
    result = remove_repeated_passages(docs_df)
    assert collect_results(result) == brute_force_dedup(corpus, 35)
    assert rows(result, "id", "row", "spans") == [("extra",) * 3] * len(corpus)


def test_count_min_has_no_false_negatives_and_few_false_positives(spread_spark):
    row_id = F.col("id")
    value = (
        F.when(row_id < 10_000, -1)
        .when(row_id < 12_000, row_id % 1000)
        .otherwise(row_id)
    )
    keyed_df = spread_spark.range(30_000, numPartitions=11).withColumn(
        "key", F.xxhash64(value)
    )
    sketch = CountMin.of(
        keyed_df, 30_000, SketchShape(width=2**13, keys_per_shard=2**11)
    )
    candidates_df = sketch.maybe_repeated(keyed_df, spread_by="id")
    partition_by_id = dict(
        rows(candidates_df.withColumn("task", F.spark_partition_id()))
    )
    assert sketch.n_shards == 15 and "Broadcast" not in physical_plan(candidates_df)
    assert (
        partition_by_id.keys() >= set(range(12_000))
        and len(partition_by_id) < 12_000 + 18_000 // 50
    )
    assert len({partition_by_id[i] for i in range(10_000)}) > 1


def test_anchored_runs_cover_each_window_once_with_fewer_keys():
    (runs,) = (
        WindowSettings().anchored_runs(pa.array([generate_text(1, 5034)])).to_pylist()
    )
    assert [i for run in runs for i in range(run["start"], run["end"])] == list(
        range(5000)
    )
    assert len(runs) < 5000 / 10


def test_deduplicated_passages_on_sample_corpus(spark, sample_source):
    result = queries.deduplicated_passages(spark, sample_source)
    assert_matches_sql(result, sample_source, sql_for("deduplicated_passages"))
