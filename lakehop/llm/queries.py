"""The corpus operators over a data folder's documents, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.llm import (
    byte_bpe, collocations, licenses, line_rules, mixing, near_duplicates, passage_dedup, quality, suffix_dedup, toxicity,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: A text is toxic from this score on.
TOXIC = 0.7
#: The share of words that each domain should have: poor texts, and good ones by language.
DOMAINS = {"poor": 0.02, "en": 0.57, "de": 0.15, "fr": 0.15, "es": 0.11}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether an id is in the third that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())


def grades(labels: DataFrame) -> DataFrame:
    """One grade for each label: 0 for poor texts, 1 for well written toxic ones, 2 for good ones."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("label"))


def domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of each labelled document, by its place in DOMAINS; other languages have none."""
    names = F.array(*map(F.lit, DOMAINS))
    name = F.when(F.col("quality") == 0, "poor").otherwise(F.col("lang"))
    return (labels.select("doc_id", "quality").join(docs.select("doc_id", "lang"), "doc_id")
            .select("doc_id", F.nullif(F.array_position(names, name), F.lit(0)).alias("place"))
            .select("doc_id", (F.col("place") - 1).alias("label")))


def domain_steps(docs: DataFrame, labels: DataFrame, column: str = "domains", n_words: str = "n_words") -> tuple[DataFrame, list]:
    """The documents with their domains' probabilities and number of words, and the steps that give their rates."""
    model = mixing.fit(docs.select("doc_id", "text"), domains(docs, labels), len(DOMAINS))
    placed = mixing.with_domains(docs, model, domains=column, n_words=n_words)
    return placed, mixing.fit_rates(placed, list(DOMAINS.values()), column, n_words)


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what is left."""
    cut = suffix_dedup.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
                      F.size("removed_runs").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates, and the one that is kept of each."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def byte_pair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes decoded from them."""
    ids = byte_bpe.encode_texts(documents(spark, data_dir).select("doc_id", "text"), rank_file()).drop("text")
    return byte_bpe.decode_texts(ids, rank_file()).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected grade; those likelier than not to be good are kept."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = quality.fit(docs, grades(training_labels(spark, data_dir)), 3)
    return quality.grade_texts(docs, model, least=2).select(
        "doc_id", held_out().alias("held_out"), "expected_grade", "grade_reached", (F.col("grade_reached") >= 0.5).alias("kept"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score and the number of significant passages."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.fit(docs, training_labels(spark, data_dir).select("doc_id", "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), F.size("toxic_passages").alias("n_passages"))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the repetition rules and keep most of their own words."""
    return line_rules.quality_rules(documents(spark, data_dir))


def domain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's domains, its rate under the weights of DOMAINS, and how often it is taken."""
    placed, steps = domain_steps(documents(spark, data_dir), training_labels(spark, data_dir))
    rate = mixing.rate(F.col("domains"), steps)
    return (placed.select("doc_id", "n_words", "domains", rate.alias("rate"))
            .withColumn("copies", mixing.copies(F.col("doc_id"), F.col("rate"))).withColumn("kept", F.col("copies") > 0))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan_licenses(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words repeat earlier passages, and the digest of the others."""
    cut = passage_dedup.remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    removed = F.aggregate("removed_words", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    left = F.when(F.col("kept_text") == "", 0).otherwise(F.length("kept_text") - F.length(F.replace("kept_text", F.lit(" "), F.lit(""))) + 1)
    return cut.select("doc_id", (left + removed).cast("long").alias("n_words"), removed.alias("n_removed"),
                      F.sha2("kept_text", 256).alias("kept_sha256"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, data_dir))
