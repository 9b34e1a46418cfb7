"""Importance resampling towards a target collection, over hashed runs of words.

A text's features are its runs of consecutive words, each hashed to a bucket. Buckets
that the target texts use more than the raw texts do gain weight, and a document's
weight is the sum over its features. Adding Gumbel noise, fixed by document, and taking
the highest scores draws documents without replacement in proportion to exp(weight).

The texts are split once: each document's buckets are kept as packed numbers, and the
histograms, of one row per bucket, and the weights are made from those.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.text import ascii_lower, read_columns
from geoheat.session import ensure_checkpoint_dir

#: A word: letters and digits of ASCII, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Weights and noise are whole numbers, in thousandths.
UNIT = 1000


def hashed_features(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1, *keep: str) -> DataFrame:
    """Per row the columns `keep`, n_words, and `features`: the buckets of all runs of 1 to `longest` words.

    Words are split from the lower-cased `text` by an untrained pre-tokeniser, which gives
    their byte offsets; a run is its words joined by one space. Null text has no words.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import PreTokenizedString, Regex
        from tokenizers.pre_tokenizers import Split

        splitter = Split(Regex(WORD), "removed", invert=True)
        for batch in batches:
            n_words, features = [], []
            for text in batch.pop("text"):
                found = PreTokenizedString(text or "")
                splitter.pre_tokenize(found)
                raw = (text or "").encode()
                words = [raw[a:b] for _, (a, b), _ in found.get_splits("original", "byte")] if text else []
                runs = [r for n in range(longest) for r in map(b" ".join, zip(*(words[i:] for i in range(n + 1))))]
                n_words.append(len(words))
                features.append((np.fromiter(map(zlib.crc32, runs), "uint32", len(runs)) % buckets).astype("<u4" if buckets > 65536 else "<u2").tobytes())
            yield batch.assign(n_words=np.array(n_words, "int64"), features=features)

    kept = texts.select(*keep, ascii_lower(F.col("text")).alias("text"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema if f.name != "text")
    return kept.mapInPandas(split, f"{fields}n_words long, features binary")


def numbers(features: bytes, buckets: int) -> np.ndarray:
    return np.frombuffer(features, "<u4" if buckets > 65536 else "<u2")


def histogram(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall in each bucket; every task adds up its own rows first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, "int64")
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(numbers(features, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, "int64")
    for row in hashed.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of target to raw frequency of each bucket, each smoothed by one."""
    size, s_all, t_all = len(raw), float(raw.sum()), float(target.sum())
    return np.array([math.floor(UNIT * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)))) for s, t in zip(raw, target)], "int64")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise fixed by seed and key, from the first 32 bits of their digest."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-UNIT * F.log(-F.log(uniform)))


def with_position(df: DataFrame, *order: Column) -> DataFrame:
    """Add `position`, from 1, in the given order, without bringing all rows to one task.

    Rows are sorted over range partitions and kept; the rows in the partitions before
    (one number per partition) are then added to the place in a row's own partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("position", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = dict(zip((r["part"] for r in sizes), np.cumsum([0] + [r["count"] for r in sizes]).tolist()))
    starts = df.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "part long, before long")
    within = F.col("position").bitwiseAND(F.lit((1 << 33) - 1))
    joined = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    return joined.withColumn("position", F.col("before") + within + 1).drop("part", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, towards the texts of `target`.

    `docs` has doc_id and text, `target` has text; other columns are ignored. Returns one
    row per input row: doc_id, n_features, weight, score, and rank from 1 in order of
    falling score (ties to the smaller doc_id), null if not drawn. Without words the weight
    is 0. A null doc_id takes part under a key of its own; rows that share an id and a text
    share a score and stand side by side in any order.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = hashed_features(docs, buckets, longest, "doc_id").checkpoint()
    gains = bucket_gains(histogram(hashed, buckets), histogram(hashed_features(target, buckets, longest), buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [numbers(f, buckets) for f in batch.pop("features")]
            yield batch.assign(n_features=np.array([len(f) for f in own], "int64"), weight=np.array([gains[f].sum() for f in own], "int64"))

    id_type = hashed.schema["doc_id"].dataType.simpleString()
    weighed = hashed.mapInPandas(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    scored = weighed.withColumns({"score": F.col("weight") + gumbel_noise(F.col("doc_id"), seed), "eligible": F.col("n_words") >= least_words})
    placed = with_position(scored, F.desc("eligible"), F.desc("score"), F.col("doc_id"))
    drawn = placed.where("eligible").count() * percent // 100
    rank = F.when(F.col("eligible") & (F.col("position") <= drawn), F.col("position"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of `documents`, drawn to resemble the texts of `benchmark`."""
    return resample(read_columns(spark, folder, "documents", "doc_id", "text"), read_columns(spark, folder, "benchmark", "text"))
