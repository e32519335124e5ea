"""Prepare a text corpus for training, stage by stage.

Every stage takes the documents that the last one kept and returns those it keeps, with the same
columns; the last one returns the training mix in order.  Results are written as Parquet
between stages, so a lost executor never reaches back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.benchmarks import remove_contaminated
from ratewise.llm.mixing import draw_mix
from ratewise.llm.queries import SOURCE_WEIGHTS
from ratewise.llm.repeats import remove_repeated_lines
from ratewise.llm.simhash import drop_near_duplicates
from ratewise.llm.tables import read_table, write_and_reread
from ratewise.llm.toxicity import add_severity, grades_of, train_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = train_severity(docs, grades_of(read_table(spark, sf_dir, "labels")))
    return add_severity(docs, model).where("not is_toxic").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier place has; `n_chars` follows the text."""
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return remove_repeated_lines(docs).withColumn("n_chars", n_chars).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold much benchmark text."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents in serving order, and how often each is served."""
    return draw_mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of `sf_dir` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
