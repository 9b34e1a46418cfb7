"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, acts on all of them and
writes its result; a lost executor or a failed stage starts again from there. All
stages but the last return the columns of the input. Decisions name documents by
doc_id, so rows without one pass the filtering stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.decontamination import find_passages, is_contaminated
from geoheat.llm.line_dedup import drop_repeated_lines
from geoheat.llm.near_duplicates import near_duplicates
from geoheat.llm.packing import pack_documents
from geoheat.llm.quality import weigh_documents
from geoheat.llm.text import read_columns
from geoheat.llm.tokens import read_vocabulary
from geoheat.session import job_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is not the only column of `ids`."""
    gone = ids.toDF("gone_id").distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble those labelled good; of a repeated doc_id, all rows go if one is rejected."""
    weighed = weigh_documents(docs, read_columns(spark, folder, "labels", "doc_id", "quality", "toxic"))
    return _without(docs, weighed.where(~F.col("selected")).select("doc_id"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many share; n_chars follows the text."""
    kept = drop_repeated_lines(docs)
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return kept.select(
        *(
            F.when(F.col("n_dropped") > 0, changed[c]).otherwise(F.col("doc")[c]).alias(c) if c in changed else F.col("doc")[c].alias(c)
            for c in docs.columns
        )
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id, once."""
    found = near_duplicates(docs).where("doc_id is not null")
    copies = found.where("component_id < doc_id").select("doc_id")
    repeated = found.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated_id"))
    one_each = _without(docs, copies)
    again = one_each.join(repeated, one_each["doc_id"] == repeated["repeated_id"], "left_semi").dropDuplicates(["doc_id"])
    return _without(one_each, repeated).unionByName(again)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = find_passages(docs, read_columns(spark, folder, "benchmark", "item_id", "text"))
    return _without(docs, found.where(is_contaminated(F.col("n_words"), F.col("n_hit"))).select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality", select_quality),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", keep_one_copy),
    ("contamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `<folder>/documents.parquet`; each result is kept in the job's shared folder."""
    out = job_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
