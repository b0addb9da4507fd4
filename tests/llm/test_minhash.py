import random
from collections import Counter, defaultdict
from itertools import combinations
from math import comb
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rulebatch.llm import prefix_filter, queries, tasks
from rulebatch.llm.components import link_within_groups
from rulebatch.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
    remoteness,
)
from tests.brute_force import components
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import collect_by_key, create_df, sort_rows, rows


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_dedup(corpus, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in corpus]
    inverted_index = defaultdict(list)
    for row, (doc_id, _) in enumerate(corpus):
        for shingle in shingle_sets[row] if doc_id is not None else ():
            inverted_index[shingle].append(row)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (corpus[a][0], corpus[b][0])
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = components(edges)
    return sort_rows(
        (i, len(doc_shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for (i, _), doc_shingles in zip(corpus, shingle_sets)
    )


def numbered_words(first, last):
    return " ".join(f"w{i}" for i in range(first, last + 1))


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(
    ("shift", "similarity"), [(0, 1.0), (10, 0.8), (30, 0.5), (90, 0.0)]
)
def test_jaccard_estimate_is_unbiased_and_band_collision_rate_matches_theory(
    bits, shift, similarity
):
    minhash = MinHash(shingle_words=1, bits=bits)
    starts = [1000 * pair + offset for pair in range(300) for offset in (0, shift)]
    texts = pa.array(numbered_words(start, start + 89) for start in starts)
    min_hashes = minhash.minima(*minhash.shingle_sets(texts))
    signatures = minhash.signatures(min_hashes)
    band_keys = minhash.band_keys(min_hashes)
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    match_prob = 0.5**bits + (1 - 0.5**bits) * similarity
    assert estimates.mean() == pytest.approx(similarity, abs=0.015)
    assert estimates.std() <= 1.15 * np.sqrt(match_prob * (1 - match_prob) / 160) / (
        1 - 0.5**bits
    )
    assert np.mean(band_keys[::2] == band_keys[1::2]) == pytest.approx(
        similarity**5, abs=0.02
    )


def test_finds_near_duplicates_in_known_examples(spark):
    corpus = [
        # 45 shingles each. Jaccard is 40/50 for adjacent documents, but 35/55 for first and last.
        (3, numbered_words(1, 48)),
        (1, numbered_words(6, 53)),
        (2, numbered_words(11, 58)),
        # Jaccard is 40/51, just below the threshold.
        (4, numbered_words(101, 148)),
        (5, numbered_words(106, 154)),
        (6, "Short\x0bTEXT"),
        (7, " short text\n"),
        (8, "short\xa0text"),
        (9, "É a"),
        (10, "é a"),
    ]
    result = find_near_duplicates(documents(spark, corpus), MinHash(shingle_words=4))
    assert collect_by_key(result, "doc_id", "n_shingles", "component_id") == {
        **{1: (45, 1), 2: (45, 1), 3: (45, 1), 4: (45, 4), 5: (46, 5)},
        **{6: (1, 6), 7: (1, 6), 8: (1, 8), 9: (1, 9), 10: (1, 10)},
    }


def test_splitting_skewed_groups_into_small_tasks_preserves_matches(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_ROWS", 0)
    template = generate_text(1, 150)
    passage = generate_text(2, 70)
    texts = [
        *[template] * 30,
        *(apply_random_edits(template, 1 + seed % 5, seed) for seed in range(90)),
        *(apply_random_edits(generate_text(3, 150), 2, seed) for seed in range(50)),
        *(
            f"{passage} {generate_text(seed // 2, 25)} end{seed}"
            for seed in range(100, 160)
        ),
        *(numbered_words(start, start + 99) for start in range(0, 300, 10)),
    ]
    corpus = list(zip(random.Random(4).sample(range(1000), len(texts)), texts))
    small_task_config = MinHash(signatures_per_task=16, texts_per_task=16)
    result = find_near_duplicates(documents(spread_spark, corpus), small_task_config)
    assert rows(result) == brute_force_dedup(corpus, 5)


def test_links_large_group_of_similar_members_in_small_tasks_and_linear_time(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all(task):
        assert len(task) < 200
        return lambda row, candidates: comparison_count.add(len(candidates)) or np.ones(
            len(candidates), bool
        )

    one = F.lit(1).cast("long")
    constant_cols = {"group": one, "weight": one, "load": F.lit(0.01)}
    edges_df = link_within_groups(
        spark.range(5000).withColumns(constant_cols), match_all
    )
    assert set(rows(edges_df, "id", "root")) == {(i, 0) for i in range(5000)}
    assert comparison_count.value < 5000


def test_remoteness_is_fraction_of_mismatch_budget_used_by_unique_shingles(spark):
    template = numbered_words(1, 16)
    corpus = [
        (1, template),
        *[(2, f"{template} a b")] * 2,
        (3, f"{template} c d e f"),
        (4, f"{template} g h i j k"),
        (5, f"{template} l"),
        (5, f"{template} m n o"),
        (6, None),
    ]
    texts_df = documents(spark, corpus).selectExpr(
        "doc_id AS id", "doc_id AS family", "text"
    )
    actual = collect_by_key(
        remoteness(texts_df, MinHash(shingle_words=1)), "id", "remoteness"
    )
    assert actual == {1: 0.0, 2: 0.5, 3: 1.0, 4: 1.25, 5: 0.25, 6: 0.0}


def test_shingles_shared_only_within_a_family_count_as_unique(spark):
    suffixes = {10: "a b c d e", 11: "a b c d", 20: "f g", 21: "f g h", 30: "h"}
    corpus = [
        (i, f"{numbered_words(1, 16)} {suffix}") for i, suffix in suffixes.items()
    ]
    texts_df = documents(spark, corpus).selectExpr(
        "doc_id AS id", "doc_id div 10 AS family", "text"
    )
    actual = collect_by_key(
        remoteness(texts_df, MinHash(shingle_words=1)), "id", "remoteness"
    )
    assert actual == {10: 1.25, 11: 1.0, 20: 0.5, 21: 8 / 17, 30: 0.0}


def test_templated_pages_with_near_duplicates_match_brute_force(spark):
    def make_near_duplicate(page, number):
        page_words = (f"page{page}word{i}" for i in range(7 + page))
        return " ".join(
            [numbered_words(0, 83), *page_words, f"copy{page}number{number}"]
        )

    texts = [
        make_near_duplicate(page, number) for page in range(40) for number in range(3)
    ]
    corpus = list(zip(random.Random(6).sample(range(1000), len(texts)), texts))
    small_task_config = MinHash(signatures_per_task=8, texts_per_task=8)
    assert rows(
        find_near_duplicates(documents(spark, corpus), small_task_config)
    ) == brute_force_dedup(corpus, 5)


def filled_template(variants):
    """Build a page of 300 fixed words and twelve six-word slots determined by ``variants``."""
    slots = (
        " ".join(f"s{s}v{v}w{i}" for i in range(6)) for s, v in enumerate(variants)
    )
    return " ".join(
        f"{numbered_words(25 * s, 25 * s + 24)} {slot}" for s, slot in enumerate(slots)
    )


def test_pages_with_shared_phrases_form_small_candidate_groups_without_losing_matches(
    spread_spark,
):
    rng = random.Random(7)
    pages = [rng.choices(range(30), k=12) for _ in range(900)]
    # Pages match if they differ in four slots but not five. Randomly edited pages fall in between.
    pages += [
        [v + 1 for v in page[:n]] + page[n:] for page, n in zip(pages, [4, 5] * 15)
    ]
    texts = list(map(filled_template, pages))
    texts += [
        apply_random_edits(texts[seed], 9 + seed % 5, seed) for seed in range(100, 160)
    ]
    corpus_df = documents(spread_spark, enumerate(texts))
    with patch.object(
        prefix_filter, "link_within_groups", wraps=link_within_groups
    ) as link_spy:
        result = find_near_duplicates(corpus_df, MinHash(4, crowded_bucket=12))
    # Grouping by the first shared phrase alone would make a third of all pairs candidates.
    group_sizes = rows(link_spy.call_args.args[0].groupBy("group").count(), "count")
    assert sum(comb(size, 2) for (size,) in group_sizes) < comb(len(texts), 2) / 4

    shingle_sets = [shingles(text, 4) for text in texts]
    vocab = {shingle: i for i, shingle in enumerate(set().union(*shingle_sets))}
    incidence = np.float32(
        [
            np.bincount([*map(vocab.get, doc_shingles)], None, len(vocab))
            for doc_shingles in shingle_sets
        ]
    )
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    component_ids = components(
        np.argwhere(5 * overlaps >= 4 * (sizes + sizes[:, None] - overlaps)).tolist()
    )
    expected = {i: component_ids.get(i, i) for i in range(len(texts))}
    assert collect_by_key(result, "doc_id", "component_id") == expected
    assert 30 < len(texts) - len(set(expected.values())) < 90


def test_family_members_share_a_root_without_direct_comparison(spark):
    def match_by_last_digits(task):
        match_keys = task["id"].to_numpy() % 100
        return lambda row, candidates: match_keys[candidates] == match_keys[row]

    def stub_remoteness(members_df):
        return members_df.select("id", F.lit(1.5).alias("remoteness"))

    # Small groups link both i and 200 + i to 100 + i, but the two co-occur only in the large group.
    records = [(i, i + step) for i in range(200) for step in (0, 100)] + [
        (-1, i) for i in range(300)
    ]
    members_df = create_df(spark, "group bigint, id bigint", records)
    members_df = members_df.withColumns({"weight": F.col("id"), "load": F.lit(0.05)})
    edges = rows(
        link_within_groups(members_df, match_by_last_digits, stub_remoteness),
        "id",
        "root",
    )
    assert {(i, i % 100) for i in range(300)} <= set(edges)
    assert all(i % 100 == root % 100 for i, root in edges)


def test_templated_pages_at_threshold_match_brute_force(spark):
    def make_page(template, number, n_unique_words):
        # A template has 80 shingles, so two pages match if they add at most 20 words in total.
        unique_words = (f"page{number}word{i}" for i in range(n_unique_words))
        return " ".join(
            [numbered_words(100 * template, 100 * template + 83), *unique_words]
        )

    page_specs = [
        (1, 0),
        *[(1, 20), (1, 21), (1, 60)] * 20,
        *[(2, 10)] * 4,
        *[(2, 11)] * 70,
    ]
    ids = random.Random(5).sample(range(1000), len(page_specs))
    corpus = [
        (i, make_page(template, i, n_unique_words))
        for i, (template, n_unique_words) in zip(ids, page_specs)
    ]
    small_task_config = MinHash(signatures_per_task=4, texts_per_task=8)
    assert rows(
        find_near_duplicates(documents(spark, corpus), small_task_config)
    ) == brute_force_dedup(corpus, 5)


@pytest.mark.parametrize("usual_remoteness", [0.6, 1.5])
def test_avoids_all_pairs_comparison_in_large_group_of_dissimilar_members(
    spark, usual_remoteness
):
    comparison_count = spark.sparkContext.accumulator(0)
    similar_ids = [7, 1900, 2999]

    def match_similar_ids(task):
        is_similar = np.isin(task["id"].to_numpy(), similar_ids)
        return (
            lambda row, candidates: comparison_count.add(len(candidates))
            or is_similar[row] & is_similar[candidates]
        )

    def stub_remoteness(members_df):
        remoteness_col = F.when(F.col("id").isin(similar_ids), 0.5).otherwise(
            usual_remoteness
        )
        return members_df.select("id", remoteness_col.alias("remoteness"))

    one = F.lit(1).cast("long")
    members_df = spark.range(3000).withColumns(
        {"group": one, "weight": one, "load": F.lit(0.02)}
    )
    edges = rows(
        link_within_groups(members_df, match_similar_ids, stub_remoteness), "id", "root"
    )
    assert {components(edges).get(i, i) for i in similar_ids} == {7}
    assert {i for i, _ in edges} == set(similar_ids)
    assert comparison_count.value < 3000 * 50


def test_member_dissimilar_in_one_group_still_matches_in_another(spark):
    # Group 1 has no similar pairs. Five of its members have a match in the much larger group 2.
    expected_matches = {1000 + i: i for i in range(5)}

    def match_by_id(task):
        ids = task["id"].to_numpy()
        match_keys = np.where(ids > max(expected_matches), -1, ids % 1000)
        return lambda row, candidates: match_keys[candidates] == match_keys[row]

    def stub_remoteness(members_df):
        return members_df.select("id", F.lit(1.5).alias("remoteness"))

    groups = {1: range(100), 2: [*expected_matches.values(), *range(1000, 1400)]}
    members_df = create_df(
        spark, "group bigint, id bigint", [(g, i) for g in groups for i in groups[g]]
    )
    members_df = members_df.withColumns({"weight": F.col("id"), "load": F.lit(0.05)})
    component_ids = components(
        rows(link_within_groups(members_df, match_by_id, stub_remoteness), "id", "root")
    )
    assert {i: component_ids.get(i, i) for i in expected_matches} == expected_matches


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_and_empty_input(spark, is_empty):
    extra_docs = [
        (20, ""),
        (21, None),
        (22, apply_random_edits(generate_text(8, 60_000), 500, 1)),
        (0, generate_text(7, 60)),
    ]
    corpus = [] if is_empty else edge_case_documents() + extra_docs
    result = find_near_duplicates(with_clashing_columns(documents(spark, corpus)))
    assert rows(result) == brute_force_dedup(corpus, 5)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    input_df = with_clashing_columns(documents(spark, edge_case_documents()))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert rows(deduped_df, "doc_id", "text") == sort_rows(
        {r for r in edge_case_documents() if r[0] != 7}
    )


def test_sample_corpus_matches_brute_force(spark, sample_source):
    result = queries.document_duplicates(spark, sample_source)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    corpus = read_sample_table(sample_source, "documents", "doc_id", "text")
    assert rows(result) == brute_force_dedup(corpus, 4)
