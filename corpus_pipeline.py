"""Prepares a training corpus: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept. All but the last return the columns
of documents. What a stage returns is written as Parquet and read back for the next one, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.llm import byte_bpe, mixing, near_duplicates, queries, suffix_dedup, toxicity
from lakehop.llm.common import broadcast_if_within, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents whose toxicity score reaches the limit.

    Null and empty texts stay, and so do repeated rows, unless their text is toxic. Columns that documents have
    besides are kept as they are, in this stage and in the next three.
    """
    labels = queries.training_labels(spark, data_dir).select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text"), labels)
    scored = toxicity.score_toxicity(docs, model, score="score of this stage", passages="passages of this stage")
    return scored.where(F.col("score of this stage") < queries.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each component of near duplicates, that of the least id.

    Texts without words are nobody's duplicates and stay.
    """
    found = near_duplicates.near_duplicates(docs)
    dropped = saved(found.where("not kept").select("doc_id"), "dropped")
    return docs.join(broadcast_if_within(dropped, 16), "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; n_chars follows the text.

    A null text stays null. A text that an earlier one holds as a whole becomes empty.
    """
    cut = suffix_dedup.remove_repeats(docs, kept="rest of the text", removed="cut runs", whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("rest of the text").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that the words of each domain match its weight; those of scarce domains repeat.

    Null and empty texts have no words; they are drawn at the rate that the model's offsets give.
    """
    domains, copy = "domains of this stage", "copy of this stage"
    placed, steps = queries.domain_steps(docs, queries.training_labels(spark, data_dir), domains, "words of this stage")
    copies = mixing.copies(F.col("doc_id"), mixing.rate(F.col(domains), steps))
    return placed.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), copies)).alias(copy)).drop(copy)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit integers, and their number; none for a null text."""
    return byte_bpe.encode_texts(docs, queries.rank_file()).select(
        "doc_id", "lang", "source", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("domain mix", mix_domains),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
