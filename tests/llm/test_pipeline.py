from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rulebatch.llm import queries
from rulebatch.llm.chunks import read_tokenizer
from rulebatch.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, sort_rows, rows

# Synthetic insult used to mark documents as toxic.
INSULT = " blorp" * 3
CLEAN_DOCUMENTS = [(i, generate_text(i, 60)) for i in range(100, 160)]
TOXIC_DOCUMENTS = [(i, generate_text(i, 60) + INSULT) for i in range(160, 180)]


def create_corpus_df(spark, corpus):
    metadata_cols = {"lang": F.lit(None).cast("string"), "source": F.lit("web")}
    return documents(spark, corpus).withColumns(
        {**metadata_cols, "n_chars": F.length("text").cast("long")}
    )


def write_corpus(spark, data_dir, corpus):
    labels = [
        (i, int(text.endswith(INSULT))) for i, text in CLEAN_DOCUMENTS + TOXIC_DOCUMENTS
    ]
    create_corpus_df(spark, corpus).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    single_line = generate_text(1, 200, per_line=200)
    # doc_id -> (input text, expected text or None if dropped). The email address is synthetic.
    cases = {
        200: (generate_text(2, 60) + INSULT, None),
        # Survives deduplication because its first occurrence (above) is dropped as toxic.
        201: (generate_text(2, 48), generate_text(2, 48)),
        202: (CLEAN_DOCUMENTS[0][1], None),
        203: (f"own line\n{CLEAN_DOCUMENTS[1][1]}", "own line"),
        204: (single_line, single_line),
        205: (f"{single_line} more", None),
        206: ("write to jo@example.com", "write to <EMAIL>"),
        207: (generate_text(3, 5000), generate_text(3, 5000)),
    }
    corpus = [
        *CLEAN_DOCUMENTS,
        *TOXIC_DOCUMENTS,
        *((i, text) for i, (text, _) in cases.items()),
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, corpus))
    tokens = defaultdict(list)
    for doc_id, _, ids in rows(packed_df, "doc_id", "piece", "ids"):
        tokens[doc_id] += np.frombuffer(ids, "<u4").tolist()
    tokenizer = Tokenizer.from_buffer(read_tokenizer(queries.PACKING_TOKENIZER))
    expected = {i: text for i, (_, text) in cases.items() if text}
    assert {i: tokenizer.decode(ids[:-1]) for i, ids in tokens.items()} == dict(
        CLEAN_DOCUMENTS
    ) | expected


@pytest.mark.parametrize("corpus", [edge_case_documents(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_input(spark, tmp_path, corpus):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCUMENTS + TOXIC_DOCUMENTS)
    docs_df = create_corpus_df(spark, corpus)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, with_clashing_columns(docs_df), data_dir))
        assert docs_df.dtypes == create_corpus_df(spark, []).dtypes
        assert docs_df.where("n_chars IS DISTINCT FROM length(text)").isEmpty()
    duplicates = {(7, generate_text(5, 60)), (None, generate_text(5, 60))}
    assert rows(docs_df, "doc_id", "text") == sort_rows(set(corpus) - duplicates)
    first_pieces_df = packing_stage(
        spark, with_clashing_columns(docs_df), data_dir
    ).where("piece = 0")
    assert rows(first_pieces_df, "doc_id") == rows(docs_df, "doc_id")


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_sample])
def test_classifiers_return_no_rows_for_empty_documents_and_labels(
    spark, tmp_path, query
):
    create_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_df(spark, "doc_id bigint, quality int, toxic int", [])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(query(spark, str(tmp_path))) == []
