"""Token ids and counts of texts, as the `tokenizers` library gives them for a word-level BPE file.

The vocabulary drops white space and never joins letters across it, so a text's
ids are those of its space-separated chunks in order. Most chunks repeat: each
worker keeps the ids of those it has met, and asks the library only for new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.text import read_columns

VOCABULARY = "word_bpe_49k.json"
#: Frequent chunks whose lengths every task gets, and the chunks the counting sketch tracks to find them.
FREQUENT, TRACKED = 20_000, 200_000
#: Sketches that one task merges, of a few MB each.
MERGED = 16
#: Chunks a worker remembers before it starts afresh, about 100 MB.
REMEMBERED = 600_000

#: Chunks that lower-casing and Unicode normalisation treat letter by letter; others go through the whole library.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-įı-ɏ]+")
#: The vocabulary's own split of a plain chunk.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level BPE vocabularies: itself where printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


def chunks(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def chunk_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from a chunk without spaces to its ids; `vocabulary` is the tokenizer file's content."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    model, letters = tokenizer.model, byte_letters()

    def encode(chunk: str) -> list[int]:
        if PLAIN.fullmatch(chunk) and "<|" not in chunk:
            pieces = PIECES.findall(chunk.lower())
            return [t.id for p in pieces for t in model.tokenize(p.encode().decode("latin-1").translate(letters))]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return encode


class Remembered(dict):
    """What `make` gives for each key asked for; forgets all when full, so memory stays bounded."""

    def __init__(self, make: Callable, start: dict | None = None):
        super().__init__(start or {})
        self.make, self.start = make, start or {}

    def __missing__(self, key):
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.start)
        value = self[key] = self.make(key)
        return value


def read_vocabulary(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer file's content, read where the job starts; tasks get it with their code."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def frequent_chunks(docs: DataFrame, merged: int = MERGED) -> list[str]:
    """The chunks that occur most in all texts, at most FREQUENT, from mergeable sketches: no chunk is shuffled.

    Each split of the input makes one sketch. They are merged in levels, `merged` at a time.
    """
    chunk = F.explode_outer(F.split("text", "[ \n]")).alias("chunk")
    sketches = docs.select(F.spark_partition_id().alias("part"), chunk).groupBy("part").agg(F.expr(f"approx_top_k_accumulate(chunk, {TRACKED})").alias("sketch"))
    left = docs.rdd.getNumPartitions()
    while True:
        left = -(-left // merged)
        group = F.floor(F.col("part") / merged).cast("int").alias("part")
        sketches = sketches.groupBy(group).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
        if left <= 1:
            break
    top = sketches.select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top")).first()
    return [r["item"] for r in (top["top"] if top else []) if r["item"] is not None]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of each text: doc_id, n_bytes and n_tokens, one row per input row.

    Lengths are looked up in two tiers: a broadcast table of the corpus's
    frequent chunks, then the worker's own memory of what it has encoded.
    No begin, end or other special token is added; strings of special tokens
    inside a text count as the library counts them. Null text is empty: 0 tokens.
    """
    encode = chunk_encoder(vocabulary)
    frequent = docs.sparkSession.sparkContext.broadcast({c: len(encode(c)) for c in frequent_chunks(docs)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = chunk_encoder(vocabulary)
        lengths = Remembered(lambda chunk: len(encode(chunk)), frequent.value)
        for batch in batches:
            n = [sum(map(lengths.__getitem__, chunks(t))) if t else 0 for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": np.array(n, "int64")})

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(count, f"doc_id {id_type}, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Per document of `documents`: bytes, tokens, and whether it has more than `limit` tokens."""
    counted = count_tokens(read_columns(spark, folder, "documents", "doc_id", "text"), read_vocabulary())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
