"""Model jobs: fit on train, compare on test, refit on dev, report on validation.

Each job takes a Spark session and the folder of the raw tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import magnitude_bucket
from ..operators.effects import ALL_EFFECTS, EffectModel, rmse_summary, score, sweep
from ..operators.ranking import global_rank
from .study import FINAL_LAM, Study

TEST_MODELS = {
    "item": (("item",), False),
    "item_user": (("item", "user"), False),
    "item_user_clamped": (("item", "user"), True),
    "item_user_genre": (("item", "user", "genre"), True),
    "item_user_genre_year": (("item", "user", "genre", "year"), True),
}

SWEEPS = {
    "item_user": ("item", "user"),
    "item_user_year": ("item", "user", "year"),
    "all_effects": ALL_EFFECTS,
}


def _metric_row(summary: DataFrame, model: str, lam: float, n_name: str) -> DataFrame:
    return summary.select(
        F.lit(model).alias("model"),
        F.lit(float(lam)).alias("lam"),
        "rmse",
        F.col("n").alias(n_name),
        "n_missing",
    )


def test_model(study: Study, name: str) -> DataFrame:
    """Test RMSE of one unregularised model fitted on train.

    The one-row result is stored and reused until the input files change, so comparisons
    such as the leaderboard do not refit models that were already scored.
    """

    def build() -> DataFrame:
        if name == "mean":
            mu = study.train.agg(F.avg("rating")).first()[0]
            scored = study.test.withColumn("prediction", F.lit(float(mu)))
            return _metric_row(rmse_summary(scored), "mean", 0.0, "n_test")
        effects, clamped = TEST_MODELS[name]
        model = study.fit(study.train, effects=effects, lam=0.0, rows_name="train")
        return _metric_row(rmse_summary(score(study.test, model, clamped)), name, 0.0, "n_test")

    digest = study.derived_digest(f"test_model:{name}")
    return study.store.reuse_or_write(f"test_model_{name}", digest, build)


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of predicting the training mean for every rating."""
    return test_model(Study(spark, data_dir), "mean")


def model_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the mean plus an unregularised item effect, unclamped."""
    return test_model(Study(spark, data_dir), "item")


def model_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of mean, item and user effects, unclamped."""
    return test_model(Study(spark, data_dir), "item_user")


def model_item_user_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the item and user model with predictions clamped to the star range."""
    return test_model(Study(spark, data_dir), "item_user_clamped")


def model_item_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of item, user and whole-genre-string effects, clamped."""
    return test_model(Study(spark, data_dir), "item_user_genre")


def model_item_user_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of item, user, genre and rating-year effects, clamped."""
    return test_model(Study(spark, data_dir), "item_user_genre_year")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of the training split."""
    study = Study(spark, data_dir)
    return study.train.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("rating").alias("mu")
    )


def out_of_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclamped item+user predictions on test strictly above 5 and below 0.5."""
    study = Study(spark, data_dir)
    model = study.fit(study.train, effects=("item", "user"), lam=0.0, rows_name="train")
    scored = score(study.test, model, clamped=False)
    return scored.agg(
        F.count_if(F.col("prediction") > 5.0).cast("bigint").alias("n_above"),
        F.count_if(F.col("prediction") < 0.5).cast("bigint").alias("n_below"),
    )


# ---------------------------------------------------------------------------- sweeps
def mark_best(grid: DataFrame) -> DataFrame:
    """Add `is_best` to a stored grid of lam values: the smallest RMSE, ties to the smaller lam."""
    order = Window.orderBy(F.asc_nulls_last("rmse"), F.asc("lam"))
    return grid.withColumn("is_best", (F.row_number().over(order) == 1) & F.col("rmse").isNotNull())


def run_sweep(study: Study, name: str, lams=None) -> DataFrame:
    """RMSE on test for each lam, with is_best on the smallest RMSE (ties to smaller lam).

    The result is stored and reused until the input files change.
    """

    def build() -> DataFrame:
        grid = sweep(
            study.train,
            study.test,
            SWEEPS[name],
            lams=lams,
            materialize=lambda df, n: study.store.write(df, f"sweep_{name}_{n}"),
            shared=study._shared_fits.setdefault(f"sweep:{lams}", {}),
        )
        small = study.store.write(grid, f"sweep_{name}_grid")
        return mark_best(small).select(F.lit(name).alias("sweep"), "lam", "rmse", "is_best")

    digest = study.derived_digest(f"sweep:{name}:{lams}")
    return study.store.reuse_or_write(f"sweep_{name}", digest, build)


def sweep_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised, clamped item+user model for lam = 0, 0.5, ..., 10."""
    return run_sweep(Study(spark, data_dir), "item_user")


def sweep_item_user_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised, clamped item+user+year model for lam = 0, 0.5, ..., 10."""
    return run_sweep(Study(spark, data_dir), "item_user_year")


def sweep_all_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised, clamped four-effect model for lam = 0, 0.5, ..., 10."""
    return run_sweep(Study(spark, data_dir), "all_effects")


def best_of(sweep_rows: DataFrame, name: str) -> DataFrame:
    best = sweep_rows.where(F.col("is_best")).select("lam", "rmse")
    spark = sweep_rows.sparkSession
    row = best.first()
    lam = row["lam"] if row else None
    rmse = row["rmse"] if row else None
    return spark.createDataFrame([(name, lam, rmse)], "sweep string, lam double, rmse double")


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best lam and its RMSE for each of the three sweeps."""
    study = Study(spark, data_dir)
    out = None
    for name in SWEEPS:
        b = best_of(run_sweep(study, name), name)
        out = b if out is None else out.unionByName(b)
    return out


# Leaderboard name of a regularised model -> the sweep that chooses its lam.
REGULARISED = {"reg_item_user": "item_user", "reg_all_effects": "all_effects"}


def leaderboard(study: Study) -> DataFrame:
    rows = [test_model(study, "mean").select("model", "lam", "rmse")]
    for name in TEST_MODELS:
        rows.append(test_model(study, name).select("model", "lam", "rmse"))
    for model_name, sweep_name in REGULARISED.items():
        b = best_of(run_sweep(study, sweep_name), sweep_name)
        rows.append(b.select(F.lit(model_name).alias("model"), "lam", "rmse"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    small = study.store.write(out, "leaderboard_rows")
    order = Window.orderBy(F.asc_nulls_last("rmse"), F.asc("model"))
    return small.withColumn("rank", F.row_number().over(order).cast("int"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the eight models of the study, best first."""
    return leaderboard(Study(spark, data_dir))


# ---------------------------------------------------------------------------- final model
def validation_scores(study: Study, model: EffectModel) -> DataFrame:
    scored = score(study.validation, model, clamped=True)
    return scored.select(
        "rating_id",
        "user_id",
        "item_id",
        "rating",
        "prediction",
        (F.col("prediction") - F.col("rating")).alias("error"),
    )


def final_summary(study: Study, model: EffectModel, name: str) -> DataFrame:
    scored = score(study.validation, model, clamped=True)
    return _metric_row(rmse_summary(scored), name, model.lam, "n_validation")


def final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four effects refitted on dev at lam 4.5, scored on validation."""
    study = Study(spark, data_dir)
    model = study.final_model
    study.write_model(model, "final_effects")
    preds = study.store.write(validation_scores(study, model), "validation_predictions")
    return _metric_row(rmse_summary(preds), "final", FINAL_LAM, "n_validation")


def final_model_train_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model with its genre effect summed over train rows only."""
    study = Study(spark, data_dir)
    model = study.fit(study.dev, lam=FINAL_LAM, tag="final_train_genre_", fit_rows={"genre": study.train})
    return final_summary(study, model, "final_reference")


def fit_effect_tables(spark: SparkSession, data_dir: str, lam: float = FINAL_LAM) -> DataFrame:
    """Regularised mean, item, user, genre and year effects fitted on dev, in long form."""
    study = Study(spark, data_dir)
    model = study.fit(study.dev, lam=lam, rows_name="dev")
    return study.write_model(model, "dev_model")


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation rating scored with the final model."""
    study = Study(spark, data_dir)
    return study.store.write(validation_scores(study, study.final_model), "validation_predictions")


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 validation predictions in rating_id order."""
    study = Study(spark, data_dir)
    first = validation_scores(study, study.final_model).orderBy("rating_id").limit(50)
    small = study.store.write(first, "validation_preview")
    pos = F.row_number().over(Window.orderBy("rating_id")).cast("int")
    return small.select(pos.alias("position"), "rating_id", "rating", "prediction")


def tune_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """lam chosen by the four-effect sweep on test, refitted on dev, RMSE on validation."""
    study = Study(spark, data_dir)
    best = best_of(run_sweep(study, "all_effects"), "all_effects").first()
    if best["lam"] is None:
        return spark.createDataFrame(
            [(None, None, study.validation.count(), None)],
            "lam double, rmse double, n_validation bigint, n_missing bigint",
        )
    model = study.fit(study.dev, lam=float(best["lam"]), rows_name="dev")
    return final_summary(study, model, "tuned").select("lam", "rmse", "n_validation", "n_missing")


def _rmse_by(scored: DataFrame, key) -> DataFrame:
    err = F.col("prediction") - F.col("rating")
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("prediction").isNull()).cast("bigint").alias("n_missing"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def rmse_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the final model per year the rating was given."""
    study = Study(spark, data_dir)
    return _rmse_by(score(study.validation, study.final_model), "rating_year")


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the final model per whole genres string."""
    study = Study(spark, data_dir)
    return _rmse_by(score(study.validation, study.final_model), "genres")


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the final model per order of magnitude of the user's dev count."""
    study = Study(spark, data_dir)
    counts = study.dev.groupBy("user_id").agg(F.count(F.lit(1)).alias("_c"))
    scored = score(study.validation, study.final_model).join(counts, "user_id", "left")
    return _rmse_by(scored.withColumn("bucket", magnitude_bucket("_c")), "bucket")


def rmse_by_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the final model per order of magnitude of the item's dev count.

    Shows how well regularisation serves rarely rated items compared with popular ones; the
    item counts come from the stored item effect table, so no extra pass over dev is needed.
    """
    study = Study(spark, data_dir)
    model = study.final_model
    counts = model.tables["item"].df.select(F.col("k_item").alias("item_id"), F.col("n_item").alias("_c"))
    scored = score(study.validation, model).join(counts, "item_id", "left")
    return _rmse_by(scored.withColumn("bucket", magnitude_bucket("_c")), "bucket")


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model validation errors in half-star bins."""
    study = Study(spark, data_dir)
    errors = validation_scores(study, study.final_model).where(F.col("error").isNotNull())
    bin_lower = (F.floor(F.col("error") / 0.5) * 0.5).cast("double")
    return errors.groupBy(bin_lower.alias("bin_lower")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def item_effect_extremes(spark: SparkSession, data_dir: str, min_n: int = 100, k: int = 10) -> DataFrame:
    """The k best and k worst regularised item effects among items with at least min_n dev rows."""
    study = Study(spark, data_dir)
    items = study.final_model.tables["item"].df.where(F.col("n_item") >= min_n)
    titled = items.join(study.movies.select("item_id", "title"), F.col("k_item") == F.col("item_id"), "left")
    base = titled.select(
        F.col("k_item").alias("item_id"), "title", F.col("n_item").alias("n"), F.col("b_item").alias("effect")
    )
    top = global_rank(base.orderBy(F.desc("effect"), "item_id").limit(k), [F.desc("effect"), F.asc("item_id")])
    bottom = global_rank(base.orderBy(F.asc("effect"), "item_id").limit(k), [F.asc("effect"), F.asc("item_id")])
    cols = ["rank", "item_id", "title", "n", "effect"]
    return top.select(F.lit("top").alias("side"), *cols).unionByName(
        bottom.select(F.lit("bottom").alias("side"), *cols)
    )
