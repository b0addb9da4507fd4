import random

import pytest

from rulebatch.llm import queries
from rulebatch.llm.line_dedup import remove_repeated_lines
from rulebatch.specs import sql_for
from tests.llm.corpora import documents, edge_case_documents, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    sort_rows,
    rows,
    count_shuffled_rows,
)


def brute_force_dedup(corpus, window=3):
    seen, results = set(), {}
    for doc_id, text in sorted(set(corpus), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - window + 1):
            window_lines = tuple(lines[start : start + window])
            if window_lines in seen and "".join(window_lines).strip():
                removed_indices.update(range(start, start + window))
            seen.add(window_lines)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            len(removed_indices),
        )
    return sort_rows(results[row] for row in corpus)


def test_removes_repeated_lines_in_known_examples(spark):
    cases = {
        1: ("a b c d e", "a b c d e"),
        2: ("x a b c d y", "x y"),
        3: ("a b x c d", "a b x c d"),
        4: ("c d e", ""),
        5: ("p q r s p q r", "p q r s"),
        6: ("z z z z z", "z"),
        7: ("m    n    o", "m    n    o"),
        8: ("ab c d", "ab c d"),
        9: ("a bc d", "a bc d"),
    }
    corpus = [(i, text.replace(" ", "\n")) for i, (text, _) in reversed(cases.items())]
    result = collect_by_key(
        remove_repeated_lines(documents(spark, corpus)), "doc_id", "text"
    )
    assert result == {
        i: expected.replace(" ", "\n") for i, (_, expected) in cases.items()
    }


@pytest.mark.parametrize("window", [1, 3])
def test_highly_duplicated_corpus_matches_brute_force(spread_spark, window):
    rng = random.Random(window)
    lines = ["", " ", "a", "a", "b", "c", "d\r", "é"]
    corpus = [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(300)
    ]
    result = remove_repeated_lines(documents(spread_spark, corpus), window)
    assert rows(result) == brute_force_dedup(corpus, window)


@pytest.mark.parametrize("corpus", [edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_handles_edge_case_and_empty_input(request, session, corpus):
    spark = request.getfixturevalue(session)
    result = remove_repeated_lines(with_clashing_columns(documents(spark, corpus)))
    actual = rows(
        result, "doc_id", "text", "n_lines", "n_removed_lines", "row", "firsts"
    )
    assert actual == [(*row, "extra", "extra") for row in brute_force_dedup(corpus)]


def test_shuffles_only_documents_with_removed_lines(spread_spark):
    corpus = [
        (i, f"opening {i}\na\nb\n{'shared' if i < 10 else i}") for i in range(500)
    ]
    result = remove_repeated_lines(documents(spread_spark, corpus))
    assert rows(result) == brute_force_dedup(corpus)
    assert count_shuffled_rows(result, "row") == 9


def test_deduplicates_document_with_many_identical_lines(spark):
    result = remove_repeated_lines(documents(spark, [(1, "again\n" * 100_000 + "end")]))
    assert rows(result.where("text != ''")) == [(1, "again\nend", 100_001, 99_999)]


def test_sample_corpus_matches_sql(spark, sample_source):
    result = queries.deduplicated_lines(spark, sample_source)
    assert_matches_sql(result, sample_source, sql_for("deduplicated_lines"))
