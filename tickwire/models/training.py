"""Shared utilities for model training."""

from pyspark.sql import DataFrame

from tickwire.storage.folders import materialize

ROWS_PER_PARTITION = 100_000


def repartition_deterministically(
    examples: DataFrame, key_cols: list[str], num_rows: int
) -> DataFrame:
    """Repartition and sort the examples by `key_cols`, deriving the partition count from `num_rows`.

    Spark ML estimators sample and aggregate per partition, so reproducible training needs a deterministic layout.
    """
    return materialize(
        examples.repartition(
            num_rows // ROWS_PER_PARTITION + 2, *key_cols
        ).sortWithinPartitions(*key_cols)
    )
