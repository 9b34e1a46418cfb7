"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

All arithmetic is on whole numbers, so every run gives the same codes. The nearest
entry is found on Walsh-Hadamard transforms: they scale all squared distances alike and
gather most of a difference in the slowest-changing coefficients. Squares are added in
that order, and an entry whose sum passes the distance of a known one drops out early.

The codebooks hold a few entries per part at any number of vectors. Each round of
training sends them to the tasks and brings back one sum per entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.text import hex_digest, read_columns
from geoheat.llm.vector_search import scaled
from geoheat.session import job_dir

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Rows compared with a codebook at a time.
ROWS = 8192


def butterflies(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, whose length is a power of two."""
    step = 1
    while step < x.shape[-1]:
        pairs = x.reshape(*x.shape[:-1], -1, 2, step)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        x = np.stack([a + b, a - b], axis=-2).reshape(x.shape)
        step *= 2
    return x


def transformed(x: np.ndarray) -> np.ndarray:
    """Rows padded with zeros to a power of two and transformed, coefficients with few sign changes first.

    Squared distances grow by the padded length. Numbers too large for 64-bit squares
    become Python integers.
    """
    size = 1 << max(x.shape[-1] - 1, 0).bit_length()
    if int(np.abs(x).max(initial=0)) ** 2 * 4 * size**3 >= 2**63:
        x = x.astype(object)
    padded = np.concatenate([x, np.zeros((len(x), size - x.shape[-1]), x.dtype)], axis=1)
    changes = np.count_nonzero(np.diff(butterflies(np.eye(size, dtype="int64")), axis=1), axis=1)
    return butterflies(padded)[:, np.argsort(changes)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry to each row (ties to the lower index) and its squared distance."""
    both = transformed(np.concatenate([rows, entries]))
    x, e = both[: len(rows)], both[len(rows) :]
    size = x.shape[1]
    row, entry = np.repeat(np.arange(len(x)), len(e)), np.tile(np.arange(len(e)), len(x))
    sums = np.zeros(len(row), x.dtype)
    at, width = 0, 1
    while at < size:
        sums = sums + ((x[row, at : at + width] - e[entry, at : at + width]) ** 2).sum(axis=1)
        at, width = at + width, at + width
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        first = sums == np.minimum.reduceat(sums, starts)[row]
        leader = entry[first][np.flatnonzero(np.diff(row[first], prepend=-1))]
        if at < size:
            known = ((x - e[leader]) ** 2).sum(axis=1)
            left = sums <= known[row]
            row, entry, sums = row[left], entry[left], sums[left]
    return leader, np.minimum.reduceat(sums, starts) // size


def in_parts(vectors: pd.Series, parts: int, width: int) -> np.ndarray:
    """Vectors by part by position; vectors shorter than all parts together end in zeros."""
    out = np.zeros((len(vectors), parts * width), "int64")
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out.reshape(len(vectors), parts, width)


def assigned(codebooks: np.ndarray) -> Callable[[pd.DataFrame], Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]]:
    """A function that cuts a batch into blocks of rows, each with its parts, their entries and their distances."""
    parts, _, width = codebooks.shape

    def blocks(batch: pd.DataFrame):
        for at in range(0, len(batch), ROWS):
            block = batch.iloc[at : at + ROWS]
            x = in_parts(block["vector"], parts, width)
            found = [nearest(x[:, p], codebooks[p]) for p in range(parts)]
            yield block, x, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    return blocks


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape
    blocks = assigned(codebooks)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(codebooks.shape, "int64"), np.zeros((parts, entries), "int64")
        for batch in batches:
            for _, x, codes, _ in blocks(batch):
                for p in range(parts):
                    np.add.at(sums[p], codes[:, p], x[:, p])
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": [s.tolist() for s in sums[part, entry]]})

    sums = vectors.select("vector").mapInPandas(add_up, "part int, entry int, n long, sums array<long>")
    totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)))
    better = codebooks.copy()
    for row in totals.collect():
        better[row["part"], row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return better


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Entries by part, index and position: first the parts of the vectors with the smallest ids, then improved in rounds.

    `vectors` has vec_id and `vector` (array<long>, none null) and is read once a round.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toPandas()
    codebooks = in_parts(first["vector"], parts, -(-longest // parts)).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        codebooks = improved(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The columns of `vectors` but `vector`, with `code` (an entry's index per part) and `error`, the squared distance."""
    blocks = assigned(codebooks)
    kept = [f for f in vectors.schema if f.name != "vector"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, _, codes, distances in blocks(batch):
                yield block.drop(columns="vector").assign(code=codes.tolist(), error=distances.sum(axis=1))

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return vectors.select(*(f.name for f in kept), "vector").mapInPandas(encode, f"{fields}code array<int>, error long")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all `embeddings` that are whole, with their error, that of their label, and a digest of the codebooks.

    The scaled vectors are written once to the shared folder, since every round reads them.
    """
    whole = read_columns(spark, folder, "embeddings", "vec_id", "label", "embedding").select("vec_id", "label", scaled(F.col("embedding"), SCALE).alias("vector"))
    stored = job_dir(spark, "vector_codes")
    whole.where("vector is not null").write.parquet(f"{stored}/vectors")
    vectors = spark.read.parquet(f"{stored}/vectors")
    codebooks = learn_codebooks(vectors)
    encode_vectors(vectors, codebooks).write.parquet(f"{stored}/codes")
    coded = spark.read.parquet(f"{stored}/codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = hex_digest(F.lit(",".join(map(str, codebooks.ravel().tolist()))))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", digest.alias("codebooks_sha256")
    )
