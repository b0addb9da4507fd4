"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulebatch.operators.bloom import PAGE_BYTES, apply_bloom_filter, bloom_split
from rulebatch.operators.measures import collect_measures

# Hot keys are the most frequent keys in a sample. Any other key is rare in the sample or makes up
# less than 1 / MAX_HOT_KEYS of it. Sampling only affects partitioning, never the result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
MAX_HOT_KEYS = 1000
# A salt bucket holds about 1 / SALTS_PER_PARTITION of a partition, so hotter keys get more salts.
SALTS_PER_PARTITION = 8

SALT = "_salt"

# Broadcast threshold for code lookup tables.
MAX_CODE_LIST_BYTES = 2**20
# Maximum number of batch key values to push down to the scan, which skips non-matching pages.
MAX_PUSHED_VALUES = 1000


class Profile(NamedTuple):
    """A table's exact row count and the sampled frequencies of each key's most common values."""

    row_count: int
    shares: Mapping[str, Mapping[int, float]]
    part_counts: Sequence[int] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], predicates: Sequence[Column] = ()
    ) -> "Profile":
        """Count total rows and matches per predicate, and sample the keys, in a single scan."""
        if not (keys or predicates):
            return cls(collect_measures(rows.groupBy().count())[0]["count"], {})
        # A sampled row is counted once under each key's hash. Every row is also counted once under
        # a null hash: at position 0 if sampled, otherwise with a null position.
        hashes = F.when(
            F.rand(0) < SAMPLE_FRACTION, F.array(F.lit(None), *map(F.xxhash64, keys))
        )
        flags = {f"_part_{i}": predicate for i, predicate in enumerate(predicates)}
        indexed_hashes = F.posexplode_outer(hashes).alias("place", "hash")
        exploded = rows.withColumns(flags).select(indexed_hashes, *flags)
        count_exprs = F.count("*").alias("count"), *(
            F.count_if(name).alias(name) for name in flags
        )
        counts = exploded.groupBy("place", "hash").agg(*count_exprs)
        is_total = F.isnull("hash")
        frequent = counts.where(is_total | (F.col("count") >= MIN_SAMPLED_ROWS))
        ranked = frequent.orderBy(is_total.desc(), F.desc("count"))
        stats = collect_measures(ranked.limit(len(keys) * MAX_HOT_KEYS + 2))
        totals = {pos: count for pos, key_hash, count, *_ in stats if key_hash is None}
        shares = {
            key: {
                key_hash: count / totals[0]
                for pos, key_hash, count, *_ in stats
                if pos == key_pos
            }
            for key_pos, key in enumerate(keys, 1)
        }
        part_counts = [
            sum(row[name] for row in stats if row["hash"] is None) for name in flags
        ]
        return cls(sum(totals.values()), shares, part_counts)


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a join key, with methods to salt both sides of the join."""

    key: StructType
    # Number of salt buckets for each hot key's hash, in descending order of frequency.
    salts: Mapping[int, int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: int | None = None,
        shares: Mapping[int, float] | None = None,
    ) -> "HotKeys":
        """Detect hot keys with one small sampling job, or from a profile's ``shares``.

        Small tables have no hot keys. Passing ``partitions``, the number of partitions the rows
        are known to fill, skips that size check and salts for at least that many partitions.
        """
        values = rows.select(*keys)
        if not partitions and is_small(values):
            shares = {}
        elif shares is None:
            shares = _hot_key_shares(values)
        n_buckets = SALTS_PER_PARTITION * max(shuffle_partitions(rows), partitions or 0)
        salt_counts = {
            key_hash: ceil(share * n_buckets) for key_hash, share in shares.items()
        }
        hot_salt_counts = {
            key_hash: n_salts
            for key_hash, n_salts in salt_counts.items()
            if n_salts > 1
        }
        return cls(values.schema.toNullable(), hot_salt_counts)

    def spread(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add a deterministic salt to each row, so task retries produce the same assignment."""
        return rows.withColumn(SALT, F.pmod(F.hash(spread_by), self._ways))

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        return rows.withColumn(SALT, F.explode(F.sequence(F.lit(0), self._ways - 1)))

    @cached_property
    def is_hot(self) -> Column:
        """Whether the row has a hot key. Never null."""
        return self._hashed.isin(*self.salts)

    @cached_property
    def _hashed(self) -> Column:
        return F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in self.key)
        )

    @cached_property
    def _ways(self) -> Column:
        salt_counts = F.map_from_arrays(
            F.lit([*self.salts]), F.lit([*self.salts.values()])
        )
        return F.when(
            self.is_hot, salt_counts.cast("map<bigint,int>")[self._hashed]
        ).otherwise(1)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_from: DataFrame | HotKeys | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys (including null) to avoid skew.

    If either side is under the session's broadcast threshold, this is a plain join. Otherwise, fact
    rows with hot keys are salted by ``spread_by``, a column that varies within a key, and only
    those keys' dimension rows are replicated. Spark's AQE skew join optimization isn't enough,
    because it skips joins that directly follow an aggregation.

    ``keys_from`` is either a cheaper DataFrame with the same hot keys, such as the facts' source
    extract, or precomputed ``HotKeys``. With ``partitions``, a dimension too large to broadcast is
    joined in at least that many tasks, regardless of how well the two sides compress.
    """
    hot_keys = keys_from if isinstance(keys_from, HotKeys) else None
    values = (facts if hot_keys or keys_from is None else keys_from).select(*keys)
    if (not partitions and is_small(values)) or is_small(dimension):
        return facts.join(dimension, [*keys], how)
    hot_keys, join_keys = hot_keys or HotKeys.of(values, keys, partitions), [*keys]
    if hot_keys.salts:
        facts, dimension, join_keys = (
            hot_keys.spread(facts, spread_by),
            hot_keys.repeat(dimension),
            [*keys, SALT],
        )
    if partitions:
        facts, dimension = (
            side.repartition(partitions, *join_keys) for side in (facts, dimension)
        )
    return facts.join(dimension, join_keys, how).drop(SALT)


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in ``batch`` during the scan, before any shuffle.

    A batch too large to broadcast falls back to a Bloom filter, so use this only where false
    positives don't affect the result. If the batch has few distinct values in the first key column,
    predicate pushdown skips most of the data in files sorted by that column.
    """
    batch_keys = batch.select(*keys).distinct()
    if not is_small(batch_keys):
        skip_filter = is_small(rows) or estimated_bytes(rows) <= PAGE_BYTES
        return rows if skip_filter else apply_bloom_filter(rows, batch, keys)
    if not is_small(rows.select(keys[0])):
        # Collect the values as strings, since Python's date range is narrower than Spark's.
        key = F.col(keys[0])
        data_type = rows.schema[keys[0]].dataType.simpleString()
        values = batch.select(key.cast("string")).distinct().take(MAX_PUSHED_VALUES + 1)
        if len(values) <= MAX_PUSHED_VALUES:
            rows = rows.where(
                key.isin([F.lit(value).try_cast(data_type) for (value,) in values])
            )
    return rows.join(F.broadcast(batch_keys), [*keys], "left_semi")


def semi_join(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Return exactly the rows whose key is in ``batch``, prefiltering to reduce the shuffle."""
    batch_keys = batch.select(*keys).distinct()
    candidates = prefilter_by_keys(rows, batch, keys)
    if is_small(batch_keys):
        return candidates
    return lookup(
        candidates, batch_keys, keys, "left_semi", spread_by=spread_by, keys_from=rows
    )


def join_sparse(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join wide rows with a low match rate, without shuffling definite non-matches.

    Unless one side can be broadcast, a Bloom filter on the keys of ``dimension`` splits the rows
    during the scan. Both inputs are read more than once, so they should be materialized.
    """
    if is_small(dimension) or is_small(rows):
        return rows.join(dimension, [*keys], how)
    candidates, unmatched = bloom_split(rows, dimension, keys)
    joined = candidates.join(dimension, [*keys], how)
    if how == "inner":
        return joined
    null_columns = {name: F.lit(None) for name in dimension.columns if name not in keys}
    return joined.union(unmatched.withColumns(null_columns).select(*joined.columns))


def join_codes(rows: DataFrame, codes: DataFrame, how: str = "inner") -> DataFrame:
    """Join a code lookup table on its first column, broadcasting it if small enough.

    Shuffling on such a low-cardinality key would leave most tasks idle.
    """
    can_broadcast = estimated_bytes(codes) <= MAX_CODE_LIST_BYTES
    return rows.join(
        F.broadcast(codes) if can_broadcast else codes, codes.columns[0], how
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_small(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which can be far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _hot_key_shares(values: DataFrame) -> dict[int, float]:
    sample = values.sample(fraction=SAMPLE_FRACTION, seed=0)
    # The rollup adds a grand total row with a null hash, which gives the sample size.
    counts = (
        sample.select(F.xxhash64(*values.columns).alias("hash")).rollup("hash").count()
    )
    frequent = counts.where(F.col("count") >= MIN_SAMPLED_ROWS).orderBy(F.desc("count"))
    hash_counts = dict(frequent.take(MAX_HOT_KEYS + 1))
    return {
        key_hash: count / hash_counts[None]
        for key_hash, count in hash_counts.items()
        if key_hash is not None
    }
