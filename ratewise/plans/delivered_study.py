"""The whole study over ratings that arrive as text files, without an archive table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.text import read_delivered_text
from ..store import Store
from . import models
from .ingest import ingest_rating_lines_into, updated_catalog
from .study import FINAL_LAM, Study


class DeliveredStudy(Study):
    """A study whose ratings and catalog changes are text files in the folders `ratings` and `items`."""

    def __init__(self, spark: SparkSession, ratings: str, items: str, catalog: DataFrame):
        super().__init__(spark, ratings, Store(spark, ratings))
        self.items_path, self.catalog = items, catalog

    @cached_property
    def inputs_digest(self) -> str:
        return self.store.fingerprint([self.data_dir, self.items_path, *self.catalog.inputFiles()], "delivered")

    @cached_property
    def ratings(self) -> DataFrame:
        good = ingest_rating_lines_into(self.store, read_delivered_text(self.spark, self.data_dir))
        return good.select("user_id", "item_id", "rating", "epoch_s")

    @cached_property
    def movies(self) -> DataFrame:
        return updated_catalog(self.store, self.catalog, read_delivered_text(self.spark, self.items_path))


def study_from_text_files(spark: SparkSession, ratings: str, items: str, catalog: DataFrame) -> DataFrame:
    """Errors of all eight test models and of the final one, for ratings delivered as text files.

    `catalog` (item_id, title, genres) is what the delivered catalog lines change.  Equal ratings count
    once, so a file that is delivered again changes nothing.  Bad lines go to a quarantine.
    """
    study = DeliveredStudy(spark, ratings, items, catalog)
    n_test = study.test.count()
    board = models.leaderboard(study).select("model", "lam", "rmse")
    missing = None
    for name in ("mean", *models.TEST_MODELS):
        row = models.test_model(study, name).select(F.lit(name).alias("name"), "n_missing")
        missing = row if missing is None else missing.unionByName(row)
    for sweep, name in (("item_user", "reg_item_user"), ("all_effects", "reg_all_effects")):
        grid = study.store.read(f"sweep_{sweep}_grid")  # the same rows are missing for every lam
        missing = missing.unionByName(grid.agg(F.max("n_missing").alias("n_missing")).select(F.lit(name).alias("name"), "n_missing"))
    test = board.join(missing, F.col("model") == F.col("name")).select(
        "model", "lam", F.lit("test").alias("split"), F.lit(n_test).cast("bigint").alias("n"), "n_missing", "rmse"
    )
    study.write_model(study.final_model, "final_effects")
    scores = study.store.write(models.validation_scores(study, study.final_model), "validation_predictions")
    final = models.rmse_summary(scores).select(
        F.lit("final").alias("model"), F.lit(FINAL_LAM).alias("lam"), F.lit("validation").alias("split"), "n", "n_missing", "rmse"
    )
    return study.store.write(test.unionByName(final), "delivered_study")
