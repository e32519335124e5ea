"""Jobs over the corpus tables: each applies one operator to a whole table.

Every function takes the session and the folder that holds the tables, and returns one row per
document, page or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.benchmarks import benchmark_hits, is_contaminated
from ratewise.llm.html import extract_main_text
from ratewise.llm.importance import importance_sample
from ratewise.llm.language_model import fit_language_model, score_texts
from ratewise.llm.mixing import mix_sources
from ratewise.llm.neighbours import nearest_neighbours
from ratewise.llm.periods import collapse_runs
from ratewise.llm.repeats import remove_repeated_lines, remove_repeated_passages
from ratewise.llm.secrets import KINDS, STRONG, find_credentials, listed
from ratewise.llm.simhash import near_duplicates
from ratewise.llm.tables import read_table
from ratewise.llm.toxicity import add_severity, grades_of, train_severity
from ratewise.llm.urls import Rule, judge_urls, learn_names

#: Weights of the sources in order of their names, repeated as needed.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]

#: Decisions about hosts and sections that no model should overrule.
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(F.col("doc").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model trained on six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model, held_out).select(
        F.col("doc").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the strong kinds, a digest of them, and all spans."""
    found = find_credentials(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    strong = F.filter("spans", lambda x: x["kind"] < len(STRONG))
    return found.select(
        F.col("doc").alias("doc_id"),
        *[count_of(kind) for kind in STRONG],
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def text_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, words lost to passages of earlier documents and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = remove_repeated_passages(docs, window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_severity(docs, grades_of(read_table(spark, data_dir, "labels")))
    return add_severity(docs, model).select("doc_id", "severity", "toxic_chance", "is_toxic")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, words inside benchmark passages, and the items that these belong to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return hits.select(
        F.col("doc").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def text_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur at an earlier place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources by weight takes."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, SOURCE_WEIGHTS).select(F.col("doc").alias("doc_id"), "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts, with all weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    drawn = importance_sample(docs, read_table(spark, data_dir, "benchmark"))
    return drawn.select(F.col("doc").alias("doc_id"), "n_features", "weight", "score", "rank")


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Runs of words per document: their number, the one with most periods, and digests of all and of the rest.

    `docs` has the columns `doc_id` and `text`.
    """
    rows = collapse_runs(docs)
    # Most periods first, then the earliest start, then the shortest period.
    most = F.expr(
        "array_max(transform(runs, r -> struct(r.length / r.period AS periods, -r.start AS start, -r.period AS period, r.length AS length)))"
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        "most.length",
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its address alone."""
    model = learn_names(read_table(spark, data_dir, "documents"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, model, URL_RULES).drop("url")
