"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the
last return the ``documents`` columns, recomputing ``n_chars`` if the text changes; other columns
are dropped. Rows are never dropped because of a null, and empty input produces empty output.
Text is never truncated, so time and memory grow roughly linearly with document length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.llm import line_dedup, minhash, packing, pii, queries, toxicity
from rulebatch.sources.scratch import materialize, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus in ``sf_dir``.

    Null and empty texts are kept, and identical texts get the same classification.
    """
    corpus = queries.read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(corpus, queries.toxicity_labels(spark, sf_dir))
    return model.drop_toxic(_select_document_columns(docs), queries.TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents left blank as a result.

    Each span is kept in the document with the lowest ID. Null and empty input texts are kept, and
    duplicate rows all get the same output text.
    """
    deduplicated = line_dedup.remove_repeated_lines(_select_document_columns(docs))
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    return _recompute_n_chars(deduplicated.where(should_keep))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents sharing 80% of their five-word shingles.

    Duplicate rows are reduced to one. Rows with no ID or no words are not clustered and are kept.
    """
    return minhash.drop_near_duplicates(_select_document_columns(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``, preserving all rows and null texts."""
    return _recompute_n_chars(
        pii.mask_personal_data(docs, pii.fit_span_classifier(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence.

    Null or empty text yields one chunk with only the end token. Duplicate rows are each packed.
    """
    chunks = packing.tokenize_and_split(
        docs, queries.PACKING_TOKENIZER, queries.CONTEXT_TOKENS
    )
    return packing.pack_pieces(chunks, queries.CONTEXT_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    Once a stage's output is written, its materialized input and scratch data are deleted.
    """
    docs, (*cleaning_stages, (_, final_stage)) = (
        queries.read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with scratch_scope() as scope:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
            scope.clear(docs)
        scope.keep(docs)
    return final_stage(spark, docs, sf_dir)


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return _select_document_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
