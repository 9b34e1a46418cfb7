"""Benchmark decontamination: which documents hold passages of benchmark items.

A set join with prefix filtering. Each benchmark item is cut into windows of 13
words (a shorter item is one window). A document that holds a window holds all
of its shingles, so one shingle is enough to find it: the rarest one in the
corpus. Documents join on that shingle alone; length and position bounds drop
matches whose window would start before or end after the document, and the
words themselves are compared for the rest.

The corpus is only scanned, never shuffled: benchmark windows are broadcast in
blocks of at most BLOCK_ROWS rows, and a larger benchmark takes more blocks.

Arrays are unnested with the outer generators: for the others the optimiser
infers a filter on the array's size, which would cut every text into words
twice, and once more for each shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.text import ascii_lower, hex_digest, read_columns
from geoheat.session import ensure_checkpoint_dir

WINDOW = 13
#: Words in a shingle; windows of fewer words are one shingle.
SHINGLE = 3
#: Benchmark windows broadcast at a time, about 200 bytes each.
BLOCK_ROWS = 200_000

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and non-ASCII characters. Null text has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _shingles(size: int) -> Column:
    """(at, key) of each run of `size` words in column `words`: where it starts and its hash."""
    last = F.size("words") - size

    def shingle(i: Column) -> Column:
        return F.struct(i.alias("at"), F.xxhash64(F.lit(size), *(F.get("words", i + k) for k in range(size))).alias("key"))

    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), shingle)).otherwise(
        F.array().cast("array<struct<at:int,key:bigint>>")
    )


def _windows(items: DataFrame) -> DataFrame:
    """Each distinct item_id and window of the items that have an id and words, with its shingles."""
    n = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1)))
    return (
        items.where(F.col("item_id").isNotNull())
        .select("item_id", words(F.col("text")).alias("words"))
        .where(n > 0)
        .select("item_id", F.explode_outer(F.transform(starts, lambda s: F.slice("words", s, WINDOW))).alias("words"))
        .distinct()
        .withColumn("size", F.least(n, F.lit(SHINGLE)))
    )


def _blocks(rows: DataFrame, *by: str) -> list[DataFrame]:
    """Parts of about BLOCK_ROWS rows each; most benchmarks are one part."""
    parts = -(-rows.count() // BLOCK_ROWS) or 1
    part = F.pmod(F.xxhash64(*by), F.lit(parts))
    return [rows.where(part == i) for i in range(parts)] if parts > 1 else [rows]


def _necessary_shingles(texts: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Each window with its shingle that is rarest in `texts`: item_id, window, offset, key."""
    shingles = reduce(
        DataFrame.unionAll,
        (windows.where(F.col("size") == k).select("item_id", "words", F.inline_outer(_shingles(k))) for k in sizes),
    )
    every = F.concat(*(_shingles(k) for k in sizes))
    in_texts = texts.select(every.alias("s")).select(F.inline_outer("s")).select("key")
    counts = reduce(
        DataFrame.unionAll,
        (in_texts.join(F.broadcast(b), "key").groupBy("key").count() for b in _blocks(shingles.select("key").distinct(), "key")),
    )
    rank = F.struct(F.coalesce("count", F.lit(0)), "key", "at")
    return (
        shingles.join(counts, "key", "left")
        .groupBy("item_id", F.col("words").alias("window"))
        .agg(F.min(rank).alias("rarest"))
        .select("item_id", "window", F.col("rarest.at").alias("offset"), F.col("rarest.key").alias("key"))
    )


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, how many lie inside passages of `items`, and the items found.

    `docs` has doc_id and text, `items` has item_id and text; other columns are
    ignored. Returns doc_id, n_words, n_hit and item_ids (distinct, sorted as
    strings), one row per input row, repeated rows included. Null and empty
    texts have no words and no hits; items with no id or no words find nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = _windows(items).checkpoint()
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # at most SHINGLE values
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    # Every document also gets a row with key 0, which always matches: documents without a hit stay in the result.
    header_row = F.expr("array(named_struct('at', -1, 'key', 0L))")
    header = docs.sparkSession.sql("select null item_id, cast(null as array<string>) window, -1 offset, 0L key")
    if sizes:
        anchors = _blocks(_necessary_shingles(texts, windows, sizes).checkpoint(), "item_id", "window")
        anchors[0] = anchors[0].unionByName(header)
    else:
        anchors = [header.withColumn("item_id", F.lit(None).cast("string"))]

    every = texts.select(
        "doc_id", "text_hash", "words", F.size("words").alias("n_words"), F.concat(header_row, *(_shingles(k) for k in sizes)).alias("s")
    ).select("doc_id", "text_hash", "words", "n_words", F.inline_outer("s"))
    start, length = F.col("at") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start + length <= F.col("n_words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.greatest(length, F.lit(0))) == F.col("window")
    found = reduce(
        DataFrame.unionAll,
        (
            every.join(F.broadcast(a), "key")
            .where(F.col("window").isNull() | (fits & same))
            .select(
                "doc_id", "text_hash", "n_words",
                F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + length).alias("end"), F.col("item_id").cast("string").alias("item"))).alias("hit"),
            )
            for a in anchors
        ),
    )
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], a["reach"]))).alias("n"),
            F.greatest(a["reach"], h["end"]).alias("reach"),
        ),
    )
    return (
        found.groupBy("doc_id", "text_hash", "n_words")
        .agg(F.count_if(F.col("hit").isNull()).alias("copies"), F.collect_list("hit").alias("hits"))
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            covered["n"].cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"]))).alias("item_ids"),
            F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
        )
        .drop("copy")
    )


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words are benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of `documents`: words inside passages of `benchmark` items, and whether they are too many."""
    found = find_passages(
        read_columns(spark, folder, "documents", "doc_id", "text"), read_columns(spark, folder, "benchmark", "item_id", "text")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        hex_digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )
