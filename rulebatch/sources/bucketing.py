"""Create a copy of the extracts bucketed by the most common join keys."""

from rulebatch.sources.extracts import CATALOG_PREFIX, Extracts

BUCKET_KEYS = {
    "loans": "loan_id",
    "installments": "loan_id",
    "visits": "visit_id",
    "payments": "visit_id",
}


def bucket_extracts(extracts: Extracts, database: str, num_buckets: int) -> str:
    """Copy the extracts into new tables in ``database`` and return the ``source`` for reading them.

    The large extracts are shuffled once here. Later jobs can then deduplicate them, join payments
    to visits, and group or join by loan without a shuffle. Each bucket is read by a single task,
    so avoid bucketing extracts that are heavily skewed towards one loan or visit.
    """
    for name in extracts.delivered():
        df = extracts[name]
        bucket_key = BUCKET_KEYS.get(name)
        writer = df.write
        if bucket_key:
            writer = (
                df.repartition(num_buckets, bucket_key)
                .write.bucketBy(num_buckets, bucket_key)
                .sortBy(bucket_key)
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet")
    return CATALOG_PREFIX + database
