"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.store import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node that it reaches, for all linked nodes but the roots.

    `links` has two columns of the same orderable type, in any direction; repeats and links
    of a node to itself do no harm.  Every link is kept as (child, parent) with the parent
    smaller.  In turns, all parents of a child are linked to its smallest parent, and parents
    are replaced by their own smallest parent.  Both keep nodes connected and never add links,
    and the number of turns grows with the logarithm of the longest path.  Each turn ends in a
    reliable checkpoint, so a lost executor costs one turn.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .distinct()
        .checkpoint()
    )
    while True:
        smallest = edges.groupBy("child").agg(F.min("parent").alias("least"), F.count("*").alias("n"))
        met = edges.join(smallest, "child")
        pairs = F.array(F.struct("child", F.col("least").alias("parent")), F.struct(F.col("parent").alias("child"), F.col("least").alias("parent")))
        edges = met.select(F.inline(pairs)).where("child != parent").distinct()
        above = edges.groupBy(F.col("child").alias("of")).agg(F.min("parent").alias("least"))
        edges = (
            edges.join(above, F.col("parent") == F.col("of"), "left")
            .select("child", F.coalesce("least", "parent").alias("parent"), F.col("of").isNotNull().alias("moved"))
            .groupBy("child", "parent")
            .agg(F.max("moved").alias("moved"))
            .checkpoint()
        )
        total, children, moved = edges.agg(F.count("*"), F.count_distinct("child"), F.max("moved")).first()
        edges = edges.select("child", "parent")
        if total == children and not moved:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("root"))
