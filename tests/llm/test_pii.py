"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import random
import re
from hashlib import sha256
from itertools import accumulate
from operator import add

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulebatch.llm import pii, queries
from rulebatch.llm.expressions import prefix_scan
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sort_rows, physical_plan, collect_records, rows

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HEX = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
MASKING_CASES = {
    "🙂é write to a.b@mail.example.com.": "🙂é write to <EMAIL>.",
    "﻿10.0.0.1﻿, 4111 1111 1111 1111": "﻿<IP>﻿, <CARD>",
    "+1 (017) 555-7713 or (017) 555-7714": "<PHONE> or <LOCAL_PHONE>",
    "a@1.2.3.4 and +1 10.20.30.40@b.example": "<EMAIL> and <PHONE>",
    "my card 9807915762804491": "my card <ACCOUNT>",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN <ACCOUNT>",
    f'token = "{HEX}"': 'token = "<SECRET>"',
    "SSN 078-05-1120, RUT 12.345.678-5": "SSN <NATIONAL_ID>, RUT <NATIONAL_ID>",
    "Ask Maria Quimby or Dr. Pell at 12 Elm Street": "Ask <NAME> or Dr. <NAME> at <STREET_ADDRESS>",
    "jo [at] example [dot] org": "<SPELLED_EMAIL>",
    "call 555-0199": "call <LOCAL_PHONE>",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    f"fixed in commit {HEX}",
    "ISBN 9780306406158 on pages 999-1002",
    "pi is 3.14159265358979 and 300.1.1.1 is no address",
    "Anna Anna went to James Park",
]


def find_base_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "ip":
            return all(
                len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in value.split(".")
            )
        if kind == "card":
            luhn = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        f"{generate_text(i, 5)} {text}"
        for i in range(5)
        for text in [*MASKING_CASES, *NON_PII_TEXTS]
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), *edge_case_documents()])
    )
    return pii.fit_span_classifier(docs_df)


def test_prefix_scan_computes_cumulative_sums(spark):
    arrays_df = spark.range(1, 20).select(F.sequence(F.lit(1), "id").alias("values"))
    for values, sums in rows(
        arrays_df.withColumn("sums", prefix_scan(F.col("values"), add))
    ):
        assert sums == list(accumulate(values))


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.92, 0.85, 0.75, 0.7])
    labels = rng.choice([-1, 1], (50_000, 1))
    is_correct = rng.random((50_000, 4)) < true_reliabilities
    has_vote = rng.random((50_000, 4)) < 0.6
    votes = np.where(is_correct, labels, -labels) * has_vote
    estimated = pii.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_reliabilities_match_reference_expectation_maximisation():
    rng = random.Random(3)
    votes = [
        [rng.choice([0, label, label, -label]) for _ in range(3)]
        for label in [1, -1] * 40
    ]
    expected = [0.8] * 3
    for _ in range(200):
        correct_counts, vote_counts = [8.0] * 3, [10] * 3
        for row in votes:
            likelihoods = {
                label: np.prod(
                    [r if v == label else 1 - r for v, r in zip(row, expected) if v]
                )
                for label in (1, -1)
            }
            for labeler in np.flatnonzero(row):
                correct_counts[labeler] += likelihoods[row[labeler]] / sum(
                    likelihoods.values()
                )
                vote_counts[labeler] += 1
        expected = np.divide(correct_counts, vote_counts)
    patterns = np.unique(votes, axis=0, return_counts=True)
    assert pii.estimate_reliabilities(*patterns, bounds=(0, 1)) == pytest.approx(
        expected
    )


def test_bounds_prevent_vote_inversion_for_negative_only_labeler():
    votes = np.array([[1, 1, 0], [1, 0, -1], [0, 0, -1]])
    counts = np.array([900, 300, 2000])
    assert pii.estimate_reliabilities(votes, counts, bounds=(0, 1))[-1] < 0.1
    assert pii.estimate_reliabilities(votes, counts)[-1] > 0.5


def test_base_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(2)
    fragments = [
        *"0123456789...  --++@@()a_é🙂\n",
        "255",
        "256",
        "4111",
        "4111111111111111",
        "a@b.c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.02.003.255",
        f"+1{2345678:9000}",
    ]
    texts += ["1" * 3000, "1 " * 50_000, "a@b" + ".c" * 50_000, "é 1.2.3.4," * 5000]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), *edge_case_documents()])
    )
    records = collect_records(
        pii.find_personal_data(docs_df, classifier).select("text", "spans")
    )
    assert len(records) == len(texts) + len(edge_case_documents())
    for row in records:
        spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
        assert [span for span in spans if span[0] in BASE_PATTERNS] == find_base_spans(
            row["text"]
        )


def test_masks_pii_and_preserves_other_text(spark, classifier):
    corpus = [*enumerate([*MASKING_CASES, *NON_PII_TEXTS], 100), *edge_case_documents()]
    docs_df = with_clashing_columns(documents(spark, corpus))
    masked_df = pii.mask_personal_data(docs_df, classifier)
    assert masked_df.columns == docs_df.columns
    assert rows(masked_df, "doc_id", "text") == sort_rows(
        (i, MASKING_CASES.get(t, t)) for i, t in corpus
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(masked_df))


def test_classifier_falls_back_to_prior_when_fitted_on_empty_input(spark):
    untrained = pii.fit_span_classifier(documents(spark, []))
    assert set(untrained.reliabilities.values()) == {0.8}
    masked_df = pii.mask_personal_data(
        documents(spark, [(1, f'token = "{HEX}"')]), untrained
    )
    assert rows(masked_df) == [(1, 'token = "<SECRET>"')]


def test_personal_data_on_sample_corpus(spark, sample_source):
    texts = dict(read_sample_table(sample_source, "documents", "doc_id", "text"))
    actual = rows(queries.personal_data(spark, sample_source))
    assert [doc_id for doc_id, *_ in actual] == sorted(texts)
    for doc_id, *counts, digest, serialized_spans in actual:
        base_spans = find_base_spans(texts[doc_id])
        serialized_base = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_PATTERNS
        ]
        assert digest == sha256(
            serialized_base.encode()
        ).hexdigest() and serialized_spans.startswith(serialized_base)
        # Besides the base PII kinds, the sample contains unvalidated card numbers and access tokens.
        extra_matches = re.finditer(r'\b[0-9]{16}\b|(?<= = ")\w{40}', texts[doc_id])
        offsets = {
            (int(start), int(end))
            for start, end in re.findall(r":(\d+):(\d+)", serialized_spans)
        }
        assert offsets == {match.span() for match in extra_matches} | {
            span[1:] for span in base_spans
        }
