"""Exploratory summaries of ratings.

All of them are grouped aggregations with map-side partial aggregation, so a hot key (the
scripted account, a blockbuster item) is pre-aggregated in every task before the shuffle.
Ranked results use `global_rank`, which stays distributed for large results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import epoch_from_ntz, magnitude_bucket, ntz_from_epoch, std_error, utc_year
from .quantiles import column_stats, exact_quantiles
from .ranking import global_rank



def _mean_band(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg("rating").alias("avg_rating"),
            F.stddev_samp("rating").alias("_sd"),
        )
        .withColumn("se", F.when(F.col("n") > 1, std_error("_sd", "n")))
        .withColumn("lower", F.col("avg_rating") - 2 * F.col("se"))
        .withColumn("upper", F.col("avg_rating") + 2 * F.col("se"))
        .drop("_sd")
    )


def rating_distribution(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def item_rating_stats(rows: DataFrame, min_n: int = 25000) -> DataFrame:
    g = (
        rows.groupBy("item_id", "title")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("rating").alias("avg_rating"))
        .where(F.col("n") >= min_n)
    )
    return global_rank(g, [F.desc("n"), F.asc("item_id"), F.asc_nulls_last("title")]).select(
        "item_id", "title", "n", "avg_rating", "rank"
    )


def user_rating_stats(rows: DataFrame, min_n: int = 3000) -> DataFrame:
    g = _mean_band(rows, ["user_id"]).where(F.col("n") >= min_n)
    return global_rank(g, [F.desc("n"), F.asc("user_id")]).select(
        "user_id", "n", "avg_rating", "se", "lower", "upper", "rank"
    )


def genre_rating_stats(rows: DataFrame, min_n: int = 100000) -> DataFrame:
    g = _mean_band(rows, ["genres"]).where(F.col("n") >= min_n)
    return global_rank(g, [F.desc("avg_rating"), F.asc_nulls_last("genres")]).select(
        "genres", "n", "avg_rating", "se", "lower", "upper", "rank"
    )


def yearly_rating_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rating_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("rating").alias("avg_rating")
    )


def single_genre_stats(rows: DataFrame) -> DataFrame:
    """Statistics per single genre name; a rating counts once under each name of its item."""
    names = F.array_distinct(F.split(F.col("genres"), r"\|", -1))
    exploded = rows.where(F.col("genres").isNotNull()).select(
        F.explode(names).alias("genre"), "rating"
    ).where(F.col("genre") != "")
    g = exploded.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("_sd"),
    )
    return g.select("genre", "n", "avg_rating", F.when(F.col("n") > 1, std_error("_sd", "n")).alias("se"))


def rating_profile(rows: DataFrame) -> DataFrame:
    """Count, min, exact quartiles, mean and max per numeric column; non-NULL count per string."""
    spark = rows.sparkSession
    prof = rows.select(
        F.col("user_id").cast("double").alias("user_id"),
        F.col("item_id").cast("double").alias("item_id"),
        F.col("rating").cast("double").alias("rating"),
        epoch_from_ntz("rated_at").cast("double").alias("epoch_s"),
        "title",
        "genres",
    )
    numeric = ["user_id", "item_id", "rating", "epoch_s"]
    stats = column_stats(prof, numeric)
    qs = exact_quantiles(prof, numeric, [0.25, 0.5, 0.75], stats=stats)
    strings = prof.agg(F.count("title").alias("t"), F.count("genres").alias("g")).first()
    out = []
    for c in numeric:
        s = stats[c]
        q1, med, q3 = qs[c]
        out.append((c, "numeric", s["n"], s["min"], q1, med, s["mean"], q3, s["max"]))
    out.append(("title", "string", int(strings["t"]), None, None, None, None, None, None))
    out.append(("genres", "string", int(strings["g"]), None, None, None, None, None, None))
    schema = (
        "column_name string, column_type string, n_nonnull bigint, min double, q1 double, "
        "median double, mean double, q3 double, max double"
    )
    return spark.createDataFrame(out, schema)


def half_star_share_by_year(valid: DataFrame) -> DataFrame:
    return (
        valid.groupBy(utc_year("epoch_s").alias("rating_year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.count_if(F.col("rating") != F.floor("rating")).cast("bigint").alias("n_half"),
        )
        .withColumn("share", F.col("n_half") / F.col("n"))
    )


def item_stats_by_year(valid: DataFrame) -> DataFrame:
    return valid.groupBy("item_id", utc_year("epoch_s").alias("rating_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.countDistinct("user_id").cast("bigint").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )


def items_never_rated(movies: DataFrame, usable: DataFrame) -> DataFrame:
    rated = usable.select("item_id").distinct()
    return movies.join(rated, "item_id", "left_anti").select("item_id", "title", "genres")


def unknown_item_ratings(valid: DataFrame, movies: DataFrame) -> DataFrame:
    catalog = movies.select("item_id").distinct()
    unknown = valid.join(catalog, "item_id", "left_anti")
    return unknown.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.countDistinct("user_id").cast("bigint").alias("n_users"),
        ntz_from_epoch(F.min("epoch_s")).alias("first_rated_at"),
        ntz_from_epoch(F.max("epoch_s")).alias("last_rated_at"),
    )


def top_raters(valid: DataFrame, k: int = 20) -> DataFrame:
    """The k most active users; the top-k cut is the report itself."""
    total = valid.count()
    per_user = valid.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.countDistinct("item_id").cast("bigint").alias("n_items"),
    )
    top = per_user.orderBy(F.desc("n"), F.asc("user_id")).limit(k)
    return global_rank(top, [F.desc("n"), F.asc("user_id")]).select(
        "rank", "user_id", "n", "n_items", (F.col("n") / F.lit(float(total))).alias("share")
    )


def dataset_density(valid: DataFrame) -> DataFrame:
    pairs = valid.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    row = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"),
        (F.sum("stars") / F.sum("n")).alias("mean_rating"),
    ).first()
    spark = valid.sparkSession
    nu, ni = int(row["n_users"]), int(row["n_items"])
    density = row["n_pairs"] / (float(nu) * float(ni)) if nu and ni else None
    return spark.createDataFrame(
        [(int(row["n_ratings"]), nu, ni, int(row["n_pairs"]), density, row["mean_rating"])],
        "n_ratings bigint, n_users bigint, n_items bigint, n_pairs bigint, density double, "
        "mean_rating double",
    )


def monthly_rating_volume(valid: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date(ntz_from_epoch("epoch_s")), "month")
    return valid.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.countDistinct("user_id").cast("bigint").alias("n_users"),
        F.countDistinct("item_id").cast("bigint").alias("n_items"),
        F.avg("rating").alias("avg_rating"),
    )


def user_rating_span(valid: DataFrame) -> DataFrame:
    day = F.to_date(ntz_from_epoch("epoch_s"))
    return valid.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        ntz_from_epoch(F.min("epoch_s")).alias("first_rated_at"),
        ntz_from_epoch(F.max("epoch_s")).alias("last_rated_at"),
        F.countDistinct(day).cast("bigint").alias("active_days"),
    )


def user_activity_buckets(valid: DataFrame) -> DataFrame:
    per_user = valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s")
    )
    return (
        per_user.groupBy(magnitude_bucket("c").alias("bucket"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_users"),
            F.sum("c").cast("bigint").alias("n_ratings"),
            F.sum("s").alias("_s"),
        )
        .select("bucket", "n_users", "n_ratings", (F.col("_s") / F.col("n_ratings")).alias("avg_rating"))
    )


def repeated_pair_ratings(valid: DataFrame) -> DataFrame:
    """Pairs rated at least twice, with the first and last rating given."""
    g = valid.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min(F.struct("epoch_s", "rating")).alias("_first"),
        F.max(F.struct("epoch_s", "rating")).alias("_last"),
    )
    return g.where(F.col("n") >= 2).select(
        "user_id",
        "item_id",
        "n",
        ntz_from_epoch("_first.epoch_s").alias("first_rated_at"),
        ntz_from_epoch("_last.epoch_s").alias("last_rated_at"),
        F.col("_first.rating").alias("first_rating"),
        F.col("_last.rating").alias("last_rating"),
    )


def exploration_report(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings per star value, item, user, genre combination and year, in one pass.

    Items, users and genre combinations are listed from a share of all ratings on: one in 360, 3000
    and 90.  Titles are looked up in `catalog` for the listed items, since Spark has to sort all
    ratings to aggregate a string with them.
    """
    sections = {"rating": "stars", "item": "item_id", "user": "user_id", "genre": "genres", "year": "rating_year"}
    keys = list(sections.values())
    least_share = {"item": 360, "user": 3000, "genre": 90}
    # `grouping_id` has a bit for every key that is summed over.
    ids = {name: (1 << len(keys)) - 1 - (1 << (len(keys) - 1 - i)) for i, name in enumerate(sections)}
    grouped = rows.withColumn("stars", F.col("rating")).groupingSets([[F.col(k)] for k in keys], *keys).agg(
        F.grouping_id().alias("section_id"),
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("sd"),
    )
    total = rows.count()
    section, key, kept = F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(True)
    for name, column in sections.items():
        here = F.col("section_id") == ids[name]
        section = F.when(here, F.lit(name)).otherwise(section)
        key = F.when(here, F.col(column).cast("string")).otherwise(key)
        if name in least_share:
            kept = F.when(here, F.col("n") * least_share[name] >= total).otherwise(kept)
    se = F.when(F.col("n") > 1, std_error("sd", "n"))
    titles = catalog.groupBy(F.col("item_id").alias("titled")).agg(F.max("title").alias("item_title"))
    is_titled = (F.col("section_id") == ids["item"]) & (F.col("item_id") == F.col("titled"))
    return grouped.where(kept).join(titles, is_titled, "left").select(
        section.alias("section"),
        key.alias("key"),
        F.col("item_title").alias("title"),
        "n",
        "avg_rating",
        se.alias("se"),
        (F.col("avg_rating") - 2 * se).alias("lower"),
        (F.col("avg_rating") + 2 * se).alias("upper"),
    )
