import json
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulebatch.llm import chunks, queries
from rulebatch.llm.chunks import ChunkCache, UnsupportedTokenizer, read_tokenizer
from rulebatch.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpora import (
    edge_case_texts,
    documents,
    edge_case_documents,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sort_rows, physical_plan, rows


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def counter_and_library(request):
    tokenizer_bytes = read_tokenizer(request.param)
    return TokenCounter(tokenizer_bytes), Tokenizer.from_buffer(tokenizer_bytes)


def reference_token_counts(corpus):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(queries.COUNTING_TOKENIZER))
    texts = [(doc_id, text or "") for doc_id, text in corpus]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


def test_heap_merge_count_matches_naive_bpe():
    rng = random.Random(1)
    symbols = [
        "".join(letters) for size in (1, 2, 3) for letters in product("ab", repeat=size)
    ]
    for _ in range(500):
        merges = rng.sample(list(product(symbols, repeat=2)), 120)
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        word = rng.choices("ab", k=rng.randrange(1, 30))
        tokens = list(word)
        while candidates := [
            (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
        ]:
            _, i = min(candidates)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        assert count_merges(word, ranks) == len(word) - len(tokens)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=strategies.lists(edge_case_texts, min_size=1, max_size=4))
def test_counts_match_reference_tokenizer_on_edge_case_texts(
    counter_and_library, texts
):
    counter, tokenizer = counter_and_library
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count(pa.array(texts)).tolist() == expected


def test_chunk_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(chunks, "MAX_REMEMBERED_CHUNKS", 8)
    cache = ChunkCache(lambda batch: batch.cast(pa.int64()))
    rng = random.Random(2)
    for _ in range(50):
        numbers = rng.choices(range(40), k=rng.randrange(12))
        assert (
            cache.lookup(pa.array(map(str, numbers), pa.string())).to_pylist()
            == numbers
        )


def test_token_counts_on_sample_corpus(spark, sample_source):
    result = queries.token_counts(spark, sample_source)
    expected = reference_token_counts(
        read_sample_table(sample_source, "documents", "doc_id", "text")
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert rows(result) == sort_rows((*row, row[-1] > 2048) for row in expected)
    assert "Exchange" not in physical_plan(result)


@pytest.mark.parametrize("corpus", [edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_input(spark, corpus):
    docs_df = with_clashing_columns(documents(spark, corpus))
    result = count_tokens(docs_df, queries.COUNTING_TOKENIZER)
    assert rows(result) == sort_rows(reference_token_counts(corpus))


def test_invalid_utf8_is_counted_as_replacement_characters(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    malformed_df = documents(spark, [(1, "")]).withColumn(
        "text", F.lit(b"a\xffb").cast("string")
    )
    result = count_tokens(malformed_df, queries.COUNTING_TOKENIZER)
    assert rows(result) == reference_token_counts([(1, "a�b")])


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    tokenizer_config = json.loads(read_tokenizer(queries.PACKING_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "altered.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(UnsupportedTokenizer):
        count_tokens(documents(spark, []), str(tmp_path / "altered.json"))
