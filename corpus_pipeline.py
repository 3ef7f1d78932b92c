"""From raw documents to a mixed, tokenized training corpus, in five stages.

Every stage takes the documents that the one before has kept, as a table with
the columns of ``documents``, and returns those that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import encoded, tokenizer_file
from quayside.llm.mixing import mixed
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.quality import with_verdict
from quayside.llm.repeated_passages import without_repeated_passages
from quayside.llm.storage import saved


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return with_verdict(docs).where("rejected_by is null").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that stand in the corpus more than once."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return without_repeated_passages(docs).withColumn("n_chars", length).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, each source taken by its weight."""
    return mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids beside each text."""
    return encoded(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
