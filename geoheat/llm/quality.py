"""Quality selection by importance resampling over hashed n-grams.

Two generative models are counted over hashed words and word pairs: one of
target text (labelled good and not toxic), one of the raw corpus. A text's
importance weight compares them: the mean log-ratio over its n-grams, and its
single worst word, which a long clean text around an insult would drown in the
mean. Documents are sampled without replacement in proportion to the weights, by
keeping the k highest weights after Gumbel noise is added.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.text import read_columns
from geoheat.llm.tokens import Remembered, chunks
from geoheat.session import ensure_checkpoint_dir

#: Buckets for words, and as many for word pairs.
BUCKETS = 1 << 18
#: Blocks of buckets: words, pairs, documents that hold a word (from HELD on); and the parts their counts are summed in.
BLOCKS, HELD, PARTS = 3, 2 * BUCKETS, 96
#: Documents added to each bucket's count, so that a few copies of a rare word weigh little.
SMOOTHING = 5.0
WORDS = re.compile(r"[^\W_]+|[^\w\s]+|_+")
#: Labelled target documents that are learned from, at most about so many.
TARGET_DOCS = 100_000
#: Share of the target documents kept for calibration that may weigh less than the cut.
LOST = 0.001
#: Weight units per unit of Gumbel noise: how closely the sample follows the weights.
SHARPNESS = 100.0
LEARN, CALIBRATE = 1, 2


def word_buckets(chunk: str) -> bytes:
    """Buckets of the words and runs of symbols in a chunk without spaces, as 4-byte numbers."""
    return b"".join((zlib.crc32(w.encode("utf-8", "replace")) % BUCKETS).to_bytes(4, "little") for w in WORDS.findall(chunk.lower()))


def ngram_buckets(text: str | None, buckets: Remembered) -> np.ndarray:
    """Buckets of a text's words, then of its word pairs (from BUCKETS on), one for each occurrence.

    A word followed by itself is the same pair whatever the word, as stuttering text may
    repeat any. A text without words has the bucket of an empty one.
    """
    words = np.frombuffer(b"".join(map(buckets.__getitem__, chunks(text or ""))), "<u4").astype("int64")
    pairs = BUCKETS + np.where(words[:-1] == words[1:], 0, (words[:-1] * 1_000_003 + words[1:]) % BUCKETS)
    return np.concatenate([words, pairs]) if len(words) else np.zeros(1, "int64")


def learn_ratio(docs: DataFrame) -> np.ndarray:
    """log(target / raw) of each bucket, from documents with `role` LEARN against all.

    Words and word pairs are counted by occurrence. A third block counts the
    documents that hold each word, so that one that repeats a word cannot make it
    look like a bad one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BLOCKS * BUCKETS), "int64")
        buckets = Remembered(word_buckets)
        for batch in batches:
            for text, role in zip(batch["text"], batch["role"]):
                found = ngram_buckets(text, buckets)
                found = np.concatenate([found, HELD + np.unique(found[found < BUCKETS])])
                np.add.at(totals[0], found, 1)
                if role == LEARN:
                    np.add.at(totals[1], found, 1)
        for part, counts in enumerate(totals.reshape(2 * PARTS, -1)):
            if counts.any():
                yield pd.DataFrame({"part": [part], "counts": [counts.tobytes()]})

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(c, "int64") for df in parts for c in df["counts"])
        yield pd.DataFrame({"part": [key[0]], "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    totals = np.zeros((2 * PARTS, BLOCKS * BUCKETS // PARTS), "int64")
    for part, counts in docs.select("text", "role").mapInPandas(count, schema).groupBy("part").applyInPandas(add, schema).collect():
        totals[part] = np.frombuffer(counts, "int64")
    smooth = totals.reshape(2, BLOCKS, BUCKETS) + SMOOTHING
    raw, target = smooth / smooth.sum(axis=2, keepdims=True)
    return np.log(target / raw).astype("float32").ravel()


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of column `key`, by narrowing a histogram; no row is sorted or collected."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        width = (high - low) / 1000
        step = F.least(F.floor((F.col("key") - low) / width), F.lit(999)) if width > 0 else F.lit(0)
        bins = keys.where(F.col("key").between(low, high)).groupBy(step.alias("bin")).agg(F.count("*").alias("n"), F.min("key"), F.max("key"))
        for _, n, least, most in sorted(bins.collect(), reverse=True):
            if k <= n:
                break
            k -= n
        if (least, most) == (low, high):
            break
        low, high = least, most
    return low


def gumbel(*seed: str) -> Column:
    """Standard Gumbel noise that a row always gets again."""
    uniform = (F.pmod(F.xxhash64(F.lit(17), *seed), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def weigh_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Importance weight of each document, and whether it is sampled.

    `docs` has doc_id and text, `labels` has doc_id, quality and toxic; other
    columns are ignored. Returns doc_id, weight and selected, one row per input
    row. Weights are 0 where the calibrated cut lies, and as many documents are
    selected as weigh no less. Null and empty texts weigh as an empty word does.
    Without target labels every weight is 0 and every document is selected.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    target = (
        labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("toxic").alias("t")).where("q = 1 and coalesce(t, 0) = 0")
    )
    share = int(1_000_000 * min(1.0, TARGET_DOCS / max(1, target.count())))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    roles = target.where(fold < share).select(F.col("doc_id").alias("labelled"), F.when(fold % 5 == 0, CALIBRATE).otherwise(LEARN).alias("role"))
    docs = docs.select("doc_id", "text").join(F.broadcast(roles), F.col("doc_id") == F.col("labelled"), "left").select("doc_id", "text", "role")
    ratio = docs.sparkSession.sparkContext.broadcast(learn_ratio(docs))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = Remembered(word_buckets)
        for batch in batches:
            found = [ngram_buckets(t, buckets) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "role": batch["role"],
                    "mean": [float(ratio.value[f].mean()) for f in found],
                    "worst": [float(ratio.value[HELD + f[f < BUCKETS]].min()) for f in found],
                    "noise": batch["noise"],
                }
            )

    rows = (
        docs.withColumn("noise", gumbel("doc_id", "text"))
        .mapInPandas(weigh, f"doc_id {id_type}, role int, mean double, worst double, noise double")
        .checkpoint()
    )
    cuts = rows.where(F.col("role") == CALIBRATE).agg(
        F.percentile_approx("mean", LOST, 10000).alias("mean"), F.percentile_approx("worst", LOST, 10000).alias("worst")
    ).first()
    if cuts["mean"] is None:
        return rows.select("doc_id", F.lit(0.0).alias("weight"), F.lit(True).alias("selected"))
    weight = F.least(F.col("mean") - cuts["mean"], F.col("worst") - cuts["worst"])
    weighed = rows.select("doc_id", weight.alias("weight"), (SHARPNESS * weight + F.col("noise")).alias("key"))
    k = weighed.where("weight >= 0").count()
    least = kth_largest(weighed, k) if k else math.inf
    return weighed.select("doc_id", "weight", (F.col("key") >= least).alias("selected"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document in `documents`, and whether it stays in the corpus."""
    return weigh_documents(
        read_columns(spark, folder, "documents", "doc_id", "text"), read_columns(spark, folder, "labels", "doc_id", "quality", "toxic")
    )
