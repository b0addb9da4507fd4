"""Copy the extracts into a year-partitioned layout so that yearly jobs can prune partitions."""

from pyspark.sql import functions as F

from rulebatch.operators.partitions import partitions_for_key
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.schemas import DEDUP_KEYS, YEAR_COLUMNS


def partition_extracts_by_year(extracts: Extracts, output_dir: str) -> str:
    """Copy the extracts to a new directory and return its path for use as a ``source``.

    Loans, visits and payments get one partition per year, such as ``paid_year=2024``, plus one for
    null dates. Large years are split into evenly sized files. Each task sorts everything it writes,
    so tasks for large extracts are sized by row count.
    """
    for name in extracts.delivered():
        df = extracts[name]
        path = f"{output_dir}/{name}.parquet"
        # An empty partitioned write produces no data files, so the schema could not be inferred.
        if name in YEAR_COLUMNS and not df.isEmpty():
            (date_col, year_col), dedup_key = YEAR_COLUMNS[name], DEDUP_KEYS[name]
            with_year_df = df.withColumn(year_col, F.year(date_col))
            if num_partitions := partitions_for_key(dedup_key, df):
                with_year_df = with_year_df.repartitionByRange(
                    num_partitions, year_col, dedup_key
                )
            else:
                with_year_df = with_year_df.hint("rebalance", year_col)
            with_year_df.write.parquet(path, partitionBy=year_col)
        else:
            df.write.parquet(path)
    return output_dir
