"""Bounded, deterministic sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64, zeroifnull

from shelfline.scaling.ordering import top
from shelfline.scaling.workspace import materialize


def sample_labels(
    labels: DataFrame, label_col: str, limit: int, staging: str
) -> DataFrame:
    """Sample up to `limit` rows of doc_id and `label` (0 or 1) by id hash, and mark the result for broadcast.

    Rows with a null id or value are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    return broadcast(materialize(sampled, staging))


def take_within_budget(
    examples: DataFrame, size: Column, budget: int, limit: int
) -> DataFrame:
    """Take examples in hash order while their cumulative size fits `budget`, adding their rank as `place`.

    `examples` must be materialized and distinct. Any example that exceeds the budget on its own is skipped. The window
    function processes only the keys of at most `limit` examples.
    """
    keyed = examples.withColumn("draw", xxhash64("doc_id", "text"))
    sizes = keyed.select("draw", zeroifnull(size).alias("size")).filter(
        col("size") <= budget
    )
    cumulative_size = F.sum("size").over(Window.orderBy("place"))
    selected = (
        top(sizes, ["draw"], limit)
        .withColumn("spent", cumulative_size)
        .filter(col("spent") <= budget)
    )
    return keyed.join(broadcast(selected.select("draw", "place")), "draw").drop("draw")
