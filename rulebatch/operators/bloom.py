"""A Bloom filter built from column expressions, for key sets too large to broadcast.

Each key sets four bits of one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The words are built by aggregation and broadcast in pages.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The false positive rate is about 1/200 at BITS_PER_KEY and 1/6 at MIN_BITS_PER_KEY.
BITS_PER_KEY, MIN_BITS_PER_KEY = 16, 4
MAX_FILTER_BYTES = 64 * 2**20
PAGE_BYTES = 2**13

_WORDS_PER_PAGE = PAGE_BYTES // 8
_PROBES, _BITS_PER_PROBE = 4, 6


def apply_bloom_filter(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``batch``, plus a few false positives, without shuffling ``rows``.

    If the batch's keys would saturate a filter of ``MAX_FILTER_BYTES``, return ``rows`` unfiltered.
    """
    candidates, _ = bloom_split(rows, batch, keys)
    return candidates


def bloom_split(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into the candidates kept by ``apply_bloom_filter`` and definite non-matches."""
    schema = rows.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))
    non_null_batch = batch.dropna(subset=[*keys])
    (n_keys,) = non_null_batch.agg(F.approx_count_distinct(key_hash)).first()
    if n_keys * MIN_BITS_PER_KEY > 8 * MAX_FILTER_BYTES:
        return rows, rows.limit(0)
    n_pages = max(
        1, ceil(min(n_keys * BITS_PER_KEY / 8, MAX_FILTER_BYTES) / PAGE_BYTES)
    )
    n_words = n_pages * _WORDS_PER_PAGE
    word_index = F.pmod(F.shiftright(key_hash, _PROBES * _BITS_PER_PROBE), n_words)
    mask = _bit_mask(key_hash)

    zero_words = batch.sparkSession.range(n_words, numPartitions=1).select(
        "id", F.lit(0)
    )
    words = non_null_batch.select(word_index.alias("word"), mask.alias("bits")).union(
        zero_words
    )
    pages = (
        words.groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(_page(F.col("word")).alias("_page"))
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits"))).bits.alias("_words")
        )
    )
    all_bits_set = (
        F.col("_words")[(word_index % _WORDS_PER_PAGE).cast("int")].bitwiseAND(mask)
        == mask
    )
    might_contain = (_page(word_index) == F.col("_page")) & all_bits_set
    return tuple(
        rows.join(F.broadcast(pages), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, i * _BITS_PER_PROBE).bitwiseAND(63)
        for i in range(_PROBES)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _page(word_index: Column) -> Column:
    return F.call_function("div", word_index, F.lit(_WORDS_PER_PAGE))
