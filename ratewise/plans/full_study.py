"""The whole rating study as one job.

Loads and enriches the archive, makes the nested split, writes the summary tables, fits and
compares all models on test, sweeps the regularisation strength, and finally scores the
four-effect model refitted on dev against validation.  All steps share one `Study`, so the
enriched table and the split are built once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import summaries
from ..operators.effects import rmse_summary
from . import models
from .study import FINAL_LAM, Study


def full_rating_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard rows (split 'test') followed by the final model's validation row."""
    study = Study(spark, data_dir)
    dev = study.dev
    write = study.store.write
    write(summaries.rating_distribution(dev), "summary_rating_distribution")
    write(summaries.item_rating_stats(study.with_titles(dev)), "summary_item_stats")
    write(summaries.user_rating_stats(dev), "summary_user_stats")
    write(summaries.genre_rating_stats(dev), "summary_genre_stats")
    write(summaries.yearly_rating_stats(dev), "summary_yearly_stats")
    board = models.leaderboard(study)
    models.run_sweep(study, "item_user_year")
    final_model = study.final_model
    study.write_model(final_model, "final_effects")
    preds = write(models.validation_scores(study, final_model), "validation_predictions")
    first = preds.orderBy("rating_id").limit(50)
    write(
        first.select(F.row_number().over(Window.orderBy("rating_id")).cast("int").alias("position"),
                     "rating_id", "rating", "prediction"),
        "validation_preview",
    )
    final = rmse_summary(preds).select(
        F.lit("final").alias("model"),
        F.lit(FINAL_LAM).alias("lam"),
        F.lit("validation").alias("split"),
        "rmse",
        F.lit(None).cast("int").alias("rank"),
    )
    rows = board.select("model", "lam", F.lit("test").alias("split"), "rmse", "rank")
    return rows.unionByName(final)
