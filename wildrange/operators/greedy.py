"""Greedy maximum coverage: pick sets one by one, each covering the most uncovered items.

Each round counts uncovered items per set with one aggregation and removes
the picked set's items with an anti join; only the single picked set name
and its count reach the driver. The remaining table is checkpointed each
round to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wildrange.session import ensure_checkpoint_dir


def greedy_cover(pairs: DataFrame, set_col: str, item_cols: list[str], max_steps: int | None = None) -> DataFrame:
    """Greedy order of sets; ties go to the smallest set name.

    ``pairs`` holds ``(set_col, *item_cols)`` rows. Returns ``step, set_col,
    new_pairs, cumulative_pairs, cumulative_share`` where the share is over
    all items that any set covers.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    remaining = pairs.select(set_col, *item_cols).distinct().checkpoint()
    total = remaining.select(*item_cols).distinct().count()
    picks = []
    cumulative = 0
    step = 0
    while max_steps is None or step < max_steps:
        best = (
            remaining.groupBy(set_col)
            .agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), F.asc(set_col))
            .limit(1)
            .collect()
        )
        if not best or best[0]["n"] == 0:
            break
        name, n = best[0][set_col], best[0]["n"]
        step += 1
        cumulative += n
        picks.append((step, name, n, cumulative, cumulative / total if total else None))
        taken = remaining.where(F.col(set_col) == name).select(*item_cols)
        remaining = remaining.join(taken, item_cols, "left_anti").checkpoint()
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType()),
            T.StructField(set_col, pairs.schema[set_col].dataType),
            T.StructField("new_pairs", T.LongType()),
            T.StructField("cumulative_pairs", T.LongType()),
            T.StructField("cumulative_share", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(picks, schema)
