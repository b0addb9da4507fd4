import random
import struct
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rulebatch.llm import queries
from rulebatch.llm.chunks import read_tokenizer
from rulebatch.llm.segmentation import PieceModel, decode, encode_n_best
from tests.llm.corpora import (
    edge_case_texts,
    documents,
    edge_case_documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sort_rows, physical_plan, rows


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_tokenizer(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(queries.PIECE_MODEL))


def reference_n_best_scores(lattice, text, n):
    """Return the top n path scores, keeping n per position (the search under test keeps only the best)."""
    text = f" {text}".replace("▁", " ") if text else ""
    best_scores = [[0.0]]
    for end in range(1, len(text) + 1):
        starts = range(max(0, end - 20), end)
        edges = {start: lattice.scores.get(text[start:end]) for start in starts}
        edges[end - 1] = lattice.scores.get(text[end - 1], lattice.unknown_score)
        edges = {start: edge for start, edge in edges.items() if edge is not None}
        candidates = [
            score + edge
            for start, edge in edges.items()
            for score in best_scores[start]
        ]
        best_scores.append(sorted(candidates, reverse=True)[:n])
    return best_scores[-1]


def assert_n_best(model, library, texts, n):
    segmentations = list(zip(*model.encode(pa.array(texts), n)))
    for row_index, text in enumerate(texts):
        _, ranks, scores, paths = zip(
            *(path for path in segmentations if path[0] == row_index)
        )
        assert list(scores) == reference_n_best_scores(model.lattice, text, n)
        assert list(ranks) == list(
            range(1, len({tuple(ids.as_py()) for ids in paths}) + 1)
        )
        for score, ids in zip(scores, (ids.as_py() for ids in paths)):
            n_unknown = len(library.decode([i for i in ids if library.is_byte(i)]))
            assert (
                score
                == sum(map(library.get_score, ids))
                + n_unknown * model.lattice.unknown_score
            )
            assert (library.decode(ids) or "") == text.replace("▁", " ")


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=strategies.lists(edge_case_texts, min_size=1, max_size=3),
    n=strategies.integers(1, 9),
)
def test_n_best_matches_reference_on_edge_case_texts(model, library, texts, n):
    assert_n_best(model, library, texts, n)


def test_n_best_matches_reference_on_prose_and_tied_scores(model, library):
    texts = [
        generate_text(1, 300),
        generate_text(2, 3),
        "a" * 500,
        " " * 100,
        "ha " * 50,
    ]
    assert_n_best(model, library, texts, 25)


def test_text_without_spaces_is_chunked_at_piece_boundaries(model, library):
    rng = random.Random(1)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x5600)) for _ in range(600))
    letters = "".join(rng.choices("aeqxzj7/", k=900))
    texts = [chinese, f"{chinese[:99]}information{chinese}", letters]
    with patch.object(
        model.lattice, "n_best", wraps=model.lattice.n_best
    ) as n_best_spy:
        assert_n_best(model, library, texts, 4)
    assert (
        max(len(chunk) for call in n_best_spy.call_args_list for chunk in call.args[0])
        < 48
    )
    assert_n_best(model, library, ["".join(generate_text(3, 300).split())], 4)


def build_unigram_model(scores):
    """Serialize a synthetic SentencePiece model protobuf from a piece-to-score mapping."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    reserved = (
        encode_piece("<unk>", 0, 2)
        + encode_piece("<s>", 0, 3)
        + encode_piece("</s>", 0, 3)
    )
    pieces = b"".join(encode_piece(text, score, 1) for text, score in scores.items())
    return reserved + pieces + encode_field(3, encode_field(1, b"identity"))


def test_unigram_best_path_matches_sentencepiece_encoding():
    rng = random.Random(2)
    texts = [generate_text(seed, 40, per_line=40) for seed in range(30)]
    normalized = "▁" + texts[0].replace(" ", "▁")
    ngrams = {
        normalized[i : i + size] for i in range(len(normalized)) for size in (2, 3, 4)
    }
    pieces = [
        *"▁abcdefghijklmnopqrstuvwxyz",
        *sorted(p for p in ngrams if "▁" not in p[1:]),
    ]
    model_proto = build_unigram_model({piece: -rng.uniform(2, 9) for piece in pieces})
    *_, ids = PieceModel(model_proto).encode(pa.array(texts), 1)
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_short_text_yields_each_segmentation_once(model, library):
    paths = map(
        library.id_to_piece, model.encode(pa.array(["the"]), 99)[-1].to_pylist()
    )
    assert sorted(map("|".join, paths)) == sorted(
        ["▁the", "▁th|e", "▁t|he", "▁t|h|e", "▁|the", "▁|th|e", "▁|t|he", "▁|t|h|e"]
    )


@pytest.mark.parametrize("corpus", [edge_case_documents(), []], ids=["odd", "empty"])
def test_round_trip_handles_edge_case_and_empty_input(spark, corpus):
    encoded_df = encode_n_best(
        with_clashing_columns(documents(spark, corpus)), queries.PIECE_MODEL, 2
    )
    decoded_df = decode(encoded_df, queries.PIECE_MODEL)
    assert rows(decoded_df, "doc_id", "rank", "text", "round_trip") == sort_rows(
        (doc_id, rank, (text or "").replace("▁", " "), "▁" not in (text or ""))
        for doc_id, text in corpus
        for rank in ((1, 2) if text else (1,))
    )


def test_decode_handles_edge_case_token_ids(spark, library):
    hello_ids = library.encode("hello wörld 🙂", add_bos=True, add_eos=True)
    id_lists = [hello_ids, [], None, [None], [10**6], [library.piece_to_id("<0xC3>")]]
    encoded_df = spark.createDataFrame(
        pa.table({"row": range(6), "ids": pa.array(id_lists)})
    )
    decoded_df = decode(
        encoded_df.withColumn("text", F.lit("replaced")), queries.PIECE_MODEL
    )
    expected = ["hello wörld 🙂", "", "", " ⁇ ", " ⁇ ", "�"]
    assert rows(decoded_df, "row", "text") == list(enumerate(expected))


def test_piece_segmentations_on_sample_corpus(spark, sample_source, library):
    texts = dict(read_sample_table(sample_source, "documents", "doc_id", "text"))
    result = queries.piece_segmentations(spark, sample_source)
    actual = rows(result, "doc_id", "rank", "ids", "round_trip")
    assert Counter(doc_id for doc_id, *_ in actual) == dict.fromkeys(texts, 3)
    assert all(
        round_trip_ok and library.decode(ids) == texts[i]
        for i, _, ids, round_trip_ok in actual
    )
    assert "Exchange" not in physical_plan(result)
