"""Delivered rating files applied to a stored archive, one after another.

What a file does to a pair depends on the archive as the earlier files left it.  Since the newest rating
of a pair always wins, that is the newest of the archived one and those of earlier files: one running
maximum per pair, so all files are judged in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..parts import PartedTable
from ..store import Store
from .merge import latest_per_pair

PAIR = ["user_id", "item_id"]
ARCHIVE = "user_id bigint, item_id bigint, rating double, epoch_s bigint"


def apply_files(archive: PartedTable, files: DataFrame, ratings: DataFrame, store: Store) -> DataFrame:
    """Apply all `ratings` to the archive and report per file what they did.

    `files` has a column file_name, `ratings` also the columns of the archive.  Files count in order of
    their names.  Returns file_name, n_pairs, n_inserted, n_updated and n_ignored.
    """
    best = F.max(F.struct("epoch_s", "rating")).alias("new")
    per_file = store.write(ratings.groupBy("file_name", *PAIR).agg(best), "delivered_pairs")
    touched = archive.parts_of(per_file)
    archived = archive.read(touched).select(*PAIR, F.struct("epoch_s", "rating").alias("old"))
    earlier = Window.partitionBy(*PAIR).orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    before = per_file.join(archived, PAIR, "left").withColumn("before", F.greatest("old", F.max("new").over(earlier)))
    did = F.when(F.col("before").isNull(), "inserted").when(F.col("new") > F.col("before"), "updated").otherwise("ignored")
    outcomes = store.write(before.select("file_name", *PAIR, "new", did.alias("did")), "delivery_outcomes")

    changed = outcomes.where("did <> 'ignored'").select(*PAIR, "new.rating", "new.epoch_s")
    parts = archive.parts_of(changed)
    archive.replace(latest_per_pair(archive.read(parts).unionByName(changed)), parts)

    counts = outcomes.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_pairs"), *[F.count_if(F.col("did") == x).alias(f"n_{x}") for x in ("inserted", "updated", "ignored")]
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_pairs", "n_inserted", "n_updated", "n_ignored")]
    return files.select("file_name").distinct().join(counts, "file_name", "left").select("file_name", *numbers)
