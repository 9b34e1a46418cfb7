"""Removal of lines that many documents repeat: navigation, licence texts, footers.

Lines are exploded, normalised and hashed; each hash gets the number of
distinct documents that hold it. Lines of hashes over the threshold are dropped
everywhere but in one document, and what is left is put together by position.

Only hashes, ids and positions are shuffled to find the repeated lines. A line
that a third of all documents hold is counted by (hash, document) first, so it
spreads over all tasks. The repeated hashes are kept before the join that marks their
copies: counted in the join's own stage, they would tie all copies of a line to one task.
Texts move once, to meet the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.text import ASCII_SPACE, ascii_lower, hex_digest, read_columns
from geoheat.session import ensure_checkpoint_dir


def line_key(line: Column) -> Column:
    """What makes two lines the same: white space stripped at both ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Lines to drop: doc_id and `drops`, an array of (position from 0, hash of the line's key).

    A key of at least `min_chars` code points that at least `min_docs`
    documents hold is dropped in all of them but the one with the largest id.
    """
    lines = (
        docs.select("doc_id", F.posexplode_outer(_lines(F.col("text"))).alias("pos", "line"))
        .where(F.octet_length("line") >= min_chars)
        .select("doc_id", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "pos", F.xxhash64("key").alias("h"), F.hash("key").alias("h2"))
    )
    ensure_checkpoint_dir(docs.sparkSession)
    repeated = (
        lines.groupBy("h", "h2")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .checkpoint()
    )
    return (
        lines.join(repeated, ["h", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("pos", "h")).alias("drops"))
    )


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Documents without the lines that at least `min_docs` documents share.

    Returns one row per input row: `doc` (a struct of all input columns, so no
    name can clash), `kept` (the text that stays), `n_lines` and `n_dropped`.
    A null or empty text is one empty line. Rows with one doc_id are one
    document when counting; rows with a null doc_id are no document to count and
    lose every repeated line.
    """
    drops = repeated_lines(docs, min_docs, min_chars).select(F.col("doc_id").alias("drop_id"), "drops")
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(drops, F.col("doc.doc_id").eqNullSafe(F.col("drop_id")), "left").select(
        "doc", "drops", _lines(F.col("doc.text")).alias("lines")
    )

    # Rows that share an id also share `drops`, so a position counts only where its line has the hash.
    def holds(d: Column) -> Column:
        return F.xxhash64(line_key(F.get("lines", d["pos"]))) == d["h"]

    cut = joined.select(
        "doc",
        "lines",
        F.size("lines").alias("n"),
        F.when(
            F.col("drops").isNotNull(),
            F.array_sort(F.array_distinct(F.transform(F.filter("drops", holds), lambda d: d["pos"]))),
        )
        .otherwise(F.array().cast("array<int>"))
        .alias("gone"),
    ).select("doc", "lines", "n", "gone", F.concat(F.array(F.lit(-1)), "gone", F.array("n")).alias("cuts"))

    # The text between two dropped lines stays as it is.
    def between(i: Column) -> Column:
        start = F.get("cuts", i) + 1
        return F.slice("lines", start + 1, F.get("cuts", i + 1) - start)

    kept = F.when(F.size("gone") == 0, F.coalesce(F.col("doc.text"), F.lit(""))).otherwise(
        F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("gone")), between)), "\n")
    )
    return cut.select(
        "doc", kept.alias("kept"), F.col("n").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped")
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of `documents`: lines, lines dropped as repeated, and a digest of the text kept."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    return drop_repeated_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", hex_digest(F.col("kept")).alias("kept_sha256"))
