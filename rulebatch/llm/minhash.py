"""Near-duplicate detection with b-bit MinHash, verified against full shingle sets.

Documents that match on a whole LSH band are candidates. Their similarity is estimated from the low
bits of each MinHash value, packed into a few words (Li and König, "b-Bit Minwise Hashing",
2010). Only texts that pass this filter are read again, and links are based on exact similarity.

Pages that share a template collide in hot buckets without being duplicates. These buckets are
searched once with an exact prefix filter instead of pairwise in every band.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.llm import prefix_filter, ragged
from rulebatch.llm.components import Comparison, link_within_groups, with_components
from rulebatch.llm.tasks import (
    BLOCK_BYTES,
    block_slices,
    select_ids_and_texts,
    map_batches,
    map_texts,
    slices_by_size,
    materialize_for_join,
    sanitize_text,
)
from rulebatch.llm.words import NON_BLANK, Words, chain, splitmix64
from rulebatch.operators.joins import lookup
from rulebatch.operators.keyed import union_all
from rulebatch.sources.scratch import materialize, materialize_with_measure

# Reject a pair if its estimated similarity is this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 6
# Number of shingles permuted per batch, small enough to fit in the CPU cache.
_SHINGLES_PER_BATCH = 2**16
# A large bucket with this fraction of near-duplicates is linked through its hub in linear time.
_MIN_CORE_SHARE = 0.05


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration and the operations that run on executors.

    A pair with similarity s shares no band with probability (1 - s^rows_per_band)^bands. By default
    that is 3 in a million at 0.8, and 7 in a billion at 0.85. Task sizes do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    bits: int = 2
    signatures_per_task: int = 4096
    texts_per_task: int = 2048
    text_bytes_per_task: int = BLOCK_BYTES
    crowded_bucket: int = 512

    def shingle_sets(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and per-text offsets."""
        words = Words.of(pc.ascii_lower(texts), NON_BLANK)
        shingles, offsets = words.ngrams(self.shingle_words, keep_short=True)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        distinct_idx = np.flatnonzero(is_first[:-1])
        return splitmix64(shingles[distinct_idx]), distinct_idx.searchsorted(offsets)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values. Each permutation multiplies by an odd constant."""
        factors = (
            splitmix64(np.arange(self._n_hashes, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minima = np.zeros((self._n_hashes, len(offsets) - 1), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        for batch_slice in slices_by_size(
            np.diff(offsets)[non_empty], _SHINGLES_PER_BATCH
        ):
            set_idx = non_empty[batch_slice]
            values = shingles[offsets[set_idx[0]] : offsets[set_idx[-1] + 1]].astype(
                np.uint32
            )
            starts = offsets[set_idx] - offsets[set_idx[0]]
            permuted = np.empty_like(values)
            for row, factor in zip(minima, factors):
                row[set_idx] = np.minimum.reduceat(
                    np.multiply(values, factor, permuted), starts
                )
        # A product's low bits depend only on the low bits of its factors, so rehash the minima.
        return splitmix64(minima.T.astype(np.uint64))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band's index and MinHash values into an LSH bucket key."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in np.split(minima, self.rows_per_band, axis=1):
            keys = chain(keys, row)
        return keys

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into words indexed by (set, bit, group of 64 minima)."""
        bit_planes = np.zeros(
            (len(minima), self.bits, -(-self._n_hashes // 64) * 64), bool
        )
        for bit in range(self.bits):
            bit_planes[:, bit, : self._n_hashes] = minima >> bit & 1
        return np.packbits(bit_planes, axis=2).view(np.uint64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each of ``others``, corrected for chance matches."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ others, axis=1)
        ).sum(axis=1)
        return (1 - mismatches / self._n_hashes - self._chance) / (1 - self._chance)

    def sketch(self, doc_ids: pa.Array, texts: pa.StringArray) -> list:
        """Return each text's id, shingle count, 128-bit set hash, band keys and signature."""
        shingles, offsets = self.shingle_sets(texts)
        hash_halves = [
            ragged.sums(h, offsets, np.uint64) for h in (shingles, splitmix64(shingles))
        ]
        minima = self.minima(shingles, offsets)
        matrices = (
            np.column_stack(hash_halves),
            self.band_keys(minima),
            self.signatures(minima),
        )
        return [doc_ids, np.diff(offsets), *map(_to_list_array, matrices)]

    def by_estimate(self, batch: pa.RecordBatch) -> Comparison:
        """Build a predicate that uses ``signature`` to test if rows might meet the threshold."""
        words = batch["signature"].flatten().to_numpy().view(np.uint64)
        signatures = words.reshape(len(batch), self.bits, -1)
        return lambda row, others: (
            self.estimate(signatures[row], signatures[others]) >= self._lowest_estimate
        )

    def by_full_sets(self, batch: pa.RecordBatch) -> Comparison:
        """Build a predicate that tests exact Jaccard similarity on ``text`` against the threshold."""
        shingles, offsets = self.shingle_sets(batch["text"])
        sizes = np.diff(offsets)
        bitmaps = _build_shared_shingle_bitmaps(shingles, offsets)
        numerator, denominator = self.exact_threshold

        def is_similar(row, others):
            overlap = np.bitwise_count(bitmaps[others] & bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            return denominator * overlap >= numerator * (
                sizes[row] + sizes[others] - overlap
            )

        return is_similar

    @cached_property
    def exact_threshold(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @property
    def _n_hashes(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    @cached_property
    def _lowest_estimate(self) -> float:
        match_prob = self._chance + (1 - self._chance) * self.threshold
        stddev = sqrt(match_prob * (1 - match_prob) / self._n_hashes) / (
            1 - self._chance
        )
        return self.threshold - _ESTIMATE_MARGIN * stddev


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity at or above the threshold.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether the two ids match) for each row. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text shorter than one shingle produces a single
    shingle of all its words.

    Null texts and texts with no words are never linked. Neither are rows with a null id, which get
    a null component and are kept. Rows with the same id share a component, and duplicate rows are
    preserved. Other columns are dropped, and empty input returns an empty DataFrame. Time and
    memory are roughly linear in text length.
    """
    schema = (
        "doc_id long, n_shingles long, "
        "content array<long>, bands array<long>, signature array<long>"
    )
    sketches = materialize(map_texts(documents, minhash.sketch, schema))
    valid = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    # Documents with identical shingle sets are linked directly; only the lowest id goes on to LSH.
    distinct = materialize(
        valid.groupBy("content").agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        )
    )
    dup_sets = distinct.where(F.col("copies") > 1).select("content", "id")
    exact_dups = lookup(
        valid.select("doc_id", "content"), dup_sets, ["content"], spread_by="doc_id"
    )
    prefilter = partial(remoteness, minhash=minhash)
    buckets, *hot_links = _search_hot_buckets(
        _build_lsh_buckets(distinct, minhash), documents, minhash
    )
    bucket_links = link_within_groups(
        buckets,
        minhash.by_estimate,
        lambda members: prefilter(
            _with_texts(members.select("id", "family"), documents)
        ),
    )
    candidates = union_all([bucket_links, *hot_links])
    verified = link_within_groups(
        _group_texts_by_root(candidates, documents, minhash),
        minhash.by_full_sets,
        prefilter,
    )
    links = exact_dups.select("doc_id", "id").union(verified.select("id", "root"))
    return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", links)


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the full rows kept by ``find_near_duplicates``, deduplicated by id and text."""
    counts = find_near_duplicates(documents, minhash).groupBy("doc_id", "kept").count()
    affected, _ = materialize_for_join(
        counts.where(~F.col("kept") | (F.col("count") > 1))
    )
    unique = documents.join(affected, "doc_id", "left_anti")
    repeated_ids = affected.where("kept")
    if repeated_ids.isEmpty():
        return unique
    repeated_docs = documents.join(repeated_ids, "doc_id", "left_semi")
    return unique.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def remoteness(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Score each ``id`` by the shingles in its ``text`` that appear in no other ``family``.

    Two sets meet a threshold t only if their symmetric difference is at most (1 - t) / t times the
    size of their intersection. Remoteness is the fraction of this budget used by the text's
    family-exclusive shingles, assuming all its other shingles match. This separates pages that
    share a template without pairwise comparisons, even if each page has its own near-duplicates.
    An id with multiple texts gets their minimum score.
    """
    sets = _materialize_shingle_sets(texts, "family", minhash)
    exploded = sets.select("row", "family", F.explode("shingles").alias("shingle"))
    is_shared = (F.min("family") < F.max("family")).alias("in_several")
    shared_shingles = materialize(
        exploded.groupBy("shingle").agg(is_shared).where("in_several")
    )
    counts = (
        lookup(exploded, shared_shingles, ["shingle"], spread_by="row")
        .groupBy("row")
        .count()
    )
    (numerator, denominator), n_shared = minhash.exact_threshold, F.coalesce(
        "count", F.lit(0)
    )
    budget = F.greatest((denominator - numerator) * n_shared, F.lit(1))
    by_id = sets.join(counts, "row", "left").groupBy("id")
    return by_id.agg(
        F.min(numerator * (F.col("size") - n_shared) / budget).alias("remoteness")
    )


def _build_lsh_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return members of non-singleton buckets, each weighted by the total size of its buckets."""
    entries = sketches.select("id", F.explode("bands").alias("group"))
    shared_buckets = materialize(
        entries.groupBy("group").count().where(F.col("count") > 1)
    )
    by_document = (
        lookup(entries, shared_buckets, ["group"], spread_by="id")
        .groupBy("id")
        .agg(F.collect_set("group"), F.sum("count"), F.max("count"))
        .toDF("id", "groups", "weight", "largest")
    )
    load = F.lit(1 / minhash.signatures_per_task).alias("load")
    return materialize(
        by_document.join(sketches, "id").select(
            F.explode("groups").alias("group"),
            "id",
            "weight",
            "largest",
            load,
            "signature",
        )
    )


def _search_hot_buckets(
    members: DataFrame, documents: DataFrame, minhash: MinHash
) -> list[DataFrame]:
    """Return the buckets still to be searched, followed by any candidate links from hot buckets.

    A hot bucket is large but has no dense core of near-duplicates, i.e. few members collide in most
    bands. Its members, and documents sharing a bucket with them, are routed to the prefix filter
    and marked ``searched`` if that takes fewer comparisons than LSH.
    """
    max_size = F.col("largest")
    weight = F.col("weight")
    threshold = minhash.exact_threshold
    is_core = (2 * weight >= minhash.bands * max_size).cast("int")
    affected_buckets, max_count = materialize_with_measure(
        members.where(max_size > minhash.crowded_bucket)
        .groupBy("group")
        .agg(F.count("*"), F.avg(is_core), F.max(weight))
        .toDF("group", "count", "core", "heaviest")
        .where(F.col("core") < _MIN_CORE_SHARE),
        F.max("count"),
    )
    if (max_count or 0) <= minhash.crowded_bucket:
        return [members]
    neighbors = lookup(members, affected_buckets, ["group"], spread_by="id").groupBy(
        "id", "weight"
    )
    hot_docs = materialize(neighbors.agg(F.max("heaviest").alias("heaviest")))
    sets = _materialize_shingle_sets(
        _with_texts(hot_docs, documents), "weight", minhash
    )
    profiles = prefix_filter.build_token_profiles(sets, threshold)
    is_cheaper = F.every(F.coalesce("cost", "heaviest") < F.col("heaviest")).alias(
        "searched"
    )
    by_id = (
        profiles.select("id", "cost").join(hot_docs, "id").groupBy("id").agg(is_cheaper)
    )
    selected_ids, n_selected = materialize_for_join(by_id.where("searched"))
    if not n_selected:
        return [members]
    selected = profiles.join(selected_ids, "id", "left_semi")
    flagged = members.join(selected_ids, "id", "left").fillna(False, ["searched"])
    pending = materialize(flagged.where("NOT searched").select("group").distinct())
    remaining = lookup(
        flagged, pending, ["group"], "left_semi", spread_by="id", keys_from=members
    )
    links = prefix_filter.find_candidate_links(
        selected, threshold, 2 * minhash.crowded_bucket
    )
    return [materialize(remaining), links]


def _materialize_shingle_sets(
    texts: DataFrame, extra_col: str, minhash: MinHash
) -> DataFrame:
    """Materialize a ``row`` id, ``size`` and ``shingles`` for each id's distinct texts.

    ``extra_col`` names a column of type long to pass through.
    """

    def compute_shingles(batches):
        for batch in batches:
            for block in block_slices(batch["text"]):
                *metadata_cols, block_texts = batch[block].columns
                shingles, offsets = minhash.shingle_sets(block_texts)
                shingle_lists = ragged.to_lists(shingles.view(np.int64), offsets)
                yield *metadata_cols, np.diff(offsets), shingle_lists

    schema = f"id long, {extra_col} long, size long, shingles array<long>"
    distinct_texts = texts.select(
        "id", extra_col, sanitize_text().alias("text")
    ).distinct()
    sets = map_batches(distinct_texts, compute_shingles, schema)
    return materialize(sets.withColumn("row", F.monotonically_increasing_id()))


def _with_texts(members: DataFrame, documents: DataFrame) -> DataFrame:
    distinct, _ = materialize_for_join(members.distinct())
    return (
        select_ids_and_texts(documents)
        .withColumnRenamed("doc_id", "id")
        .join(distinct, "id")
    )


def _group_texts_by_root(
    candidates: DataFrame, documents: DataFrame, minhash: MinHash
) -> DataFrame:
    """Group candidates by root so each text is shuffled once per root rather than once per pair."""
    texts = _with_texts(candidates.withColumnRenamed("root", "group"), documents)
    byte_load = F.octet_length("text") / minhash.text_bytes_per_task
    load = F.least(F.greatest(F.lit(1 / minhash.texts_per_task), byte_load), F.lit(0.5))
    return materialize(texts.distinct().withColumn("load", load))


def _build_shared_shingle_bitmaps(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitmap over the shingles that occur in more than one set."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    bit_positions = np.cumsum(counts > 1) - 1
    is_shared = counts[codes] > 1
    n_words = bit_positions[-1] // 64 + 1
    word, bit = np.divmod(bit_positions[codes[is_shared]], 64)
    bitmaps = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    np.add.at(
        bitmaps,
        ragged.parent_indices(offsets)[is_shared] * n_words + word,
        1 << bit.astype(np.uint64),
    )
    return bitmaps.reshape(len(offsets) - 1, n_words)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1) * matrix[0].size
    return ragged.to_lists(matrix.ravel().view(np.int64), offsets)
