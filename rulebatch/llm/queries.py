"""Queries that run each operator with production settings on the full tables of a corpus directory.

The directory contains ``documents.parquet``, ``labels.parquet`` (``doc_id``, ``quality``,
``toxic``) and ``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``). Tokenizer files are
loaded from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.llm import packing, pii, quality
from rulebatch.llm.bit_sliced import BitSlicedIndex
from rulebatch.llm.embedding_dedup import find_embedding_duplicates
from rulebatch.llm.fill_in_middle import FillInMiddleConfig
from rulebatch.llm.hard_negatives import mine_hard_negatives
from rulebatch.llm.integer_vectors import filter_finite_vectors
from rulebatch.llm.labelled import get_sampled_documents, sample_labels
from rulebatch.llm.line_dedup import remove_repeated_lines
from rulebatch.llm.minhash import MinHash, find_near_duplicates
from rulebatch.llm.pii_labelers import BASE_KINDS
from rulebatch.llm.segmentation import encode_n_best
from rulebatch.llm.substring_dedup import remove_repeated_passages
from rulebatch.llm.token_counts import count_tokens
from rulebatch.llm.toxicity import fit_toxicity
from rulebatch.sources.scratch import materialize

CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7
MAX_QUALITY_EXAMPLES = 50_000

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate the toxicity model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the toxicity labels in the training split."""
    labels = read_table(spark, source, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col("toxic").alias("label"))


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(read_table(spark, source, "documents"), COUNTING_TOKENIZER)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen three-line sequences from each text."""
    return remove_repeated_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    documents = read_table(spark, source, "documents")
    pieces_df = packing.tokenize_and_split(documents, PACKING_TOKENIZER, CONTEXT_TOKENS)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and supporting evidence."""
    documents = read_table(spark, source, "documents")
    scores_df = fit_toxicity(documents, toxicity_labels(spark, source)).score(documents)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return scores_df.select(
        "doc_id", held_out, "score", predicted, "terms", "neighbours"
    )


def quality_sample(spark: SparkSession, source: str) -> DataFrame:
    """Compute importance weights targeting high-quality documents, and flag the resampled rows.

    The sampling fraction is the share of positive quality labels, or 1 if there are no labels.
    """
    documents = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    sample_df = materialize(sample_labels(labels, MAX_QUALITY_EXAMPLES))
    positive_rate = sample_df.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
    target_df = get_sampled_documents(documents, sample_df.where(F.col("label") == 1))
    weights_df = quality.compute_importance_weights(
        documents, quality.fit_log_ratios(target_df, documents)
    )
    return quality.gumbel_top_k(weights_df, round(positive_rate * documents.count()))


def document_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents that share 80% of their four-word shingles, and pick one per cluster."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), MinHash(shingle_words=4)
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector by quantised inner product."""
    vectors = filter_finite_vectors(read_table(spark, source, "embeddings"))
    index = BitSlicedIndex.build(vectors, scale=64)
    return index.search(vectors.where(F.col("vec_id") % 20 == 0), k=20)


def vector_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.98, and pick one per cluster."""
    return find_embedding_duplicates(
        read_table(spark, source, "embeddings"), 0.98, within="label"
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII counts by base kind, a digest of those spans, and all spans."""

    def format_spans(spans):
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds):
        return F.filter(
            "spans", lambda span: span.kind.isin([kind.name for kind in kinds])
        )

    documents = read_table(spark, source, "documents").select("doc_id", "text")
    return pii.find_personal_data(documents, pii.fit_span_classifier(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind.name}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def piece_segmentations(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's three best SentencePiece segmentations, with a round-trip check."""
    return encode_n_best(read_table(spark, source, "documents"), PIECE_MODEL, n=3)


def infilling_examples(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's infilling split, with digests of the output and the restored text."""
    fim_config = FillInMiddleConfig()
    restored = fim_config.restored(F.col("output"), F.col("form"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    examples_df = fim_config.transform(read_table(spark, source, "documents"))
    return examples_df.withColumns(digests).drop("output")


def deduplicated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 35-word passages, returning word counts and a digest of each remaining text."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", digest
    )


def hard_negative_triples(spark: SparkSession, source: str) -> DataFrame:
    """Mine the top five positives for every fiftieth vector, with three hard negatives for each."""
    return mine_hard_negatives(read_table(spark, source, "embeddings"), is_anchor())


def is_anchor() -> Column:
    """Return a predicate for the anchor vectors used to mine training triples."""
    return F.col("vec_id") % 50 == 0
