"""Data quality, split and exploratory jobs over the rating archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import summaries
from ..operators.enrich import ENRICHED_COLS
from ..operators.month_profiles import month_profiles, period_profiles, runs_of_years
from ..operators.splits import OUTER_P, OUTER_SEED, cold_start_repair, stratified_holdout
from ..operators.validate import outcome_counts, quarantine_rows
from ..operators.validate import usable_rows
from .study import Study


# ---------------------------------------------------------------------------- validation
def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per validation outcome; unusable rows are written to the quarantine."""
    study = Study(spark, data_dir)
    study.store.write(quarantine_rows(study.ratings), "ratings_quarantine")
    return outcome_counts(study.ratings, study.movies)


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived rows with a NULL field, an off-grid rating, or extra copies of a repeated row."""
    study = Study(spark, data_dir)
    return study.store.write(quarantine_rows(study.ratings), "ratings_quarantine")


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable ratings with id, UTC time, year, title and genres."""
    study = Study(spark, data_dir)
    return study.store.reuse_or_write("enriched_ratings", study.inputs_digest, lambda: study.with_titles(study.enriched))


# ---------------------------------------------------------------------------- splits
def outer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified, repaired 10% validation holdout: (rating_id, split).

    The stored table has one partition for dev and one for validation.
    """
    study = Study(spark, data_dir)
    labels = study.outer.table.select("rating_id", "split")
    return study.store.reuse_or_write("outer_split", study.inputs_digest, lambda: labels, ["split"])


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched rating labelled train, test or validation."""
    study = Study(spark, data_dir)
    labeled = study.with_titles(study.nested).select(*ENRICHED_COLS, "split")
    return study.store.reuse_or_write("nested_split", study.inputs_digest, lambda: labeled, ["split"])


def stratified_holdout_job(spark: SparkSession, data_dir: str, p: float = OUTER_P, seed: int = OUTER_SEED) -> DataFrame:
    """Seeded, rating-stratified holdout of enriched ratings, before any repair."""
    study = Study(spark, data_dir)
    marked, _ = stratified_holdout(study.enriched, p=p, seed=seed)
    return marked.select("rating_id", "stratum", "held")


def cold_start_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with a user or item unseen in train moved back to train."""
    study = Study(spark, data_dir)
    marked, _ = stratified_holdout(study.enriched, p=OUTER_P, seed=OUTER_SEED)
    repaired = cold_start_repair(marked, materialize=study.store.write)
    side = F.when(F.col("held") & ~F.col("moved"), F.lit("holdout")).otherwise(F.lit("train"))
    return repaired.select("rating_id", side.alias("side"), "moved")


class SplitIntegrityError(AssertionError):
    pass


def split_integrity(enriched: DataFrame, nested: DataFrame) -> DataFrame:
    counts = nested.groupBy("rating_id").agg(F.count(F.lit(1)).alias("c"))
    n_multi = counts.where(F.col("c") > 1).count()
    n_unsplit = enriched.select("rating_id").join(counts, "rating_id", "left_anti").count()
    per_split = {r["split"]: r["n"] for r in nested.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    train = nested.where(F.col("split") == "train")
    seen_u = train.select("user_id").distinct()
    seen_i = train.select("item_id").distinct()
    test = nested.where(F.col("split") == "test")
    cold_test = (
        test.join(seen_u.withColumn("_u", F.lit(1)), "user_id", "left")
        .join(seen_i.withColumn("_i", F.lit(1)), "item_id", "left")
        .where(F.col("_u").isNull() | F.col("_i").isNull())
        .count()
    )
    dev = nested.where(F.col("split").isin("train", "test"))
    dev_u = dev.select("user_id").distinct().withColumn("_u", F.lit(1))
    dev_i = dev.select("item_id").distinct().withColumn("_i", F.lit(1))
    cold_val = (
        nested.where(F.col("split") == "validation")
        .join(dev_u, "user_id", "left")
        .join(dev_i, "item_id", "left")
        .where(F.col("_u").isNull() | F.col("_i").isNull())
        .count()
    )
    row = (
        enriched.count(),
        per_split.get("train", 0),
        per_split.get("test", 0),
        per_split.get("validation", 0),
        n_unsplit,
        n_multi,
        cold_test,
        cold_val,
    )
    return nested.sparkSession.createDataFrame(
        [row],
        "n_enriched bigint, n_train bigint, n_test bigint, n_validation bigint, n_unsplit bigint, "
        "n_multi bigint, n_cold_test bigint, n_cold_validation bigint",
    )


def split_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the nested split and fail the run on any violation."""
    study = Study(spark, data_dir)
    result = split_integrity(study.enriched, study.nested)
    r = result.first()
    bad = {k: r[k] for k in ("n_unsplit", "n_multi", "n_cold_test", "n_cold_validation") if r[k]}
    if bad:
        raise SplitIntegrityError(f"nested split violates its laws: {bad}")
    return result


def split_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held out, moved back and kept at each level of the nested split."""
    study = Study(spark, data_dir)
    rows = []
    for level in (study.outer, study.inner):
        t = level.table
        agg = t.agg(
            F.count(F.lit(1)).alias("n_input"),
            F.count_if(F.col("held")).alias("n_held"),
            F.count_if(F.col("moved")).alias("n_moved"),
        ).first()
        n_input, n_held, n_moved = int(agg["n_input"]), int(agg["n_held"]), int(agg["n_moved"])
        n_holdout = n_held - n_moved
        rows.append((level.name, n_input, n_held, n_moved, n_holdout, n_input - n_holdout))
    return spark.createDataFrame(
        rows, "level string, n_input bigint, n_held bigint, n_moved bigint, n_holdout bigint, n_kept bigint"
    )


def split_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strata of both split levels with breaks, sizes and quotas."""
    study = Study(spark, data_dir)
    rows = []
    for level in (study.outer, study.inner):
        st = level.strata
        for s in sorted(st.counts):
            rows.append(
                (level.name, s, st.upper(s), st.counts[s], st.quota(s, level.p), st.min_label[s], st.max_label[s])
            )
    return spark.createDataFrame(
        rows,
        "level string, stratum int, upper double, n bigint, n_held bigint, min_rating double, max_rating double",
    )


# ---------------------------------------------------------------------------- dev summaries
def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, exact quartiles, mean and max per numeric dev column."""
    study = Study(spark, data_dir)
    return summaries.rating_profile(study.with_titles(study.dev))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev ratings per star value."""
    return summaries.rating_distribution(Study(spark, data_dir).dev)


def item_rating_stats(spark: SparkSession, data_dir: str, min_n: int = 25000) -> DataFrame:
    """Count and mean per item on dev for items with at least min_n ratings."""
    study = Study(spark, data_dir)
    return summaries.item_rating_stats(study.with_titles(study.dev), min_n)


def user_rating_stats(spark: SparkSession, data_dir: str, min_n: int = 3000) -> DataFrame:
    """Count, mean and two-standard-error band per user on dev."""
    return summaries.user_rating_stats(Study(spark, data_dir).dev, min_n)


def genre_rating_stats(spark: SparkSession, data_dir: str, min_n: int = 100000) -> DataFrame:
    """Count, mean and band per whole genre string on dev."""
    return summaries.genre_rating_stats(Study(spark, data_dir).dev, min_n)


def yearly_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean per UTC year the rating was given, on dev."""
    return summaries.yearly_rating_stats(Study(spark, data_dir).dev)


def single_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and standard error per single genre name on dev."""
    return summaries.single_genre_stats(Study(spark, data_dir).dev)


# ---------------------------------------------------------------------------- archive summaries
def half_star_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of half-star ratings per year."""
    return summaries.half_star_share_by_year(Study(spark, data_dir).valid)


def item_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, users and mean of every item in every year it was rated."""
    return summaries.item_stats_by_year(Study(spark, data_dir).valid)


def items_never_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items with no usable rating."""
    study = Study(spark, data_dir)
    return summaries.items_never_rated(study.movies, usable_rows(study.ratings))


def unknown_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated items missing from the catalog."""
    study = Study(spark, data_dir)
    return summaries.unknown_item_ratings(study.valid, study.movies)


def top_raters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most active users and their share of all ratings."""
    return summaries.top_raters(Study(spark, data_dir).valid, k)


def dataset_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, users, items, distinct pairs and fill of the user-by-item matrix."""
    return summaries.dataset_density(Study(spark, data_dir).valid)


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, users, items and mean per UTC calendar month."""
    return summaries.monthly_rating_volume(Study(spark, data_dir).valid)


def user_rating_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, first and last time, distinct active days."""
    return summaries.user_rating_span(Study(spark, data_dir).valid)


def user_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by order of magnitude of their rating count."""
    return summaries.user_activity_buckets(Study(spark, data_dir).valid)


def repeated_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-item pairs rated more than once, with the first and last rating."""
    return summaries.repeated_pair_ratings(Study(spark, data_dir).valid)


def period_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the ratings of every run of whole years, from one stored profile per month."""
    study = Study(spark, data_dir)
    digest = study.derived_digest("month_profiles")
    months = study.store.reuse_or_write("month_profiles", digest, lambda: month_profiles(study.valid))
    return period_profiles(months, runs_of_years(months)).drop("first", "last")
