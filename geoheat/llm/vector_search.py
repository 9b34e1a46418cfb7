"""Exact nearest vectors by inner product, with a vector-approximation file.

Beside the exact vectors stands a file of cells: one byte for each component, telling
which part of the component's range it lies in. The cells alone give a lower and an
upper bound of every score. One scan of them finds how high each query's k-th best score
must be at least, over all vectors; a second one lists the vectors whose upper bound
reaches it. Only these are read exactly, those with the highest bounds first; the
others follow only where their bound still reaches the k-th score found. No score is estimated, so
the result is exact.

Cells and queries travel as blocks, each a row holding a small matrix. Queries are
broadcast in groups of at most QUERY_BYTES.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.text import read_columns
from geoheat.session import ensure_checkpoint_dir

#: Vectors or queries in a block, queries compared with a block at a time, and bytes of queries broadcast at a time.
BLOCK, QUERIES, QUERY_BYTES = 4096, 256, 32 << 20
#: Cells a component's range is cut into; each fits a byte.
CELLS = 256
NO_SCORE = np.iinfo("int64").min


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector is null or holds a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def matrix_of(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    matrix = np.zeros((len(vectors), width), "int64")
    for row, v in zip(matrix, vectors):
        row[: len(v)] = v
    return matrix


def component_ranges(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The lowest value of each component, zero included, and the width of its cells."""

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = matrix_of(batch["vector"], max(map(len, batch["vector"]), default=0))
            if matrix.size:
                yield pd.DataFrame({"at": range(matrix.shape[1]), "low": matrix.min(axis=0), "high": matrix.max(axis=0)})

    rows = vectors.select("vector").mapInPandas(ranges, "at int, low long, high long").groupBy("at").agg(F.min("low"), F.max("high")).orderBy("at").collect()
    low, high = (np.array([r[i] for r in rows], "int64") for i in (1, 2))
    low = np.minimum(low, 0)
    return low, (np.maximum(high, 0) - low) // CELLS + 1


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer a @ b.T; through floating point where that is exact, which is far faster."""
    size = int(np.abs(a).max(initial=0)) * int(b.max(initial=0)) * a.shape[1]
    if size >= 2**52:
        return a @ b.T.astype("int64")
    kind = "float32" if size < 2**23 else "float64"
    return (a.astype(kind) @ b.T.astype(kind)).astype("int64")


def approximate(vectors: DataFrame, low: np.ndarray, width: np.ndarray) -> DataFrame:
    """The cells of (vec_id, vector) rows, in blocks: ids and cells."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                cells = (matrix_of(part["vector"], len(low)) - low) // width
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy("int64").tobytes()], "cells": [cells.astype("uint8").tobytes()]})

    return vectors.mapInPandas(blocks, "ids binary, cells binary")


def in_query_blocks(queries: DataFrame, width: int) -> DataFrame:
    """(vec_id, vector, least) rows in blocks; `least` is what a score must reach."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                columns = {"query_ids": part["vec_id"].to_numpy("int64"), "least": part["least"].to_numpy("int64"), "queries": matrix_of(part["vector"], width)}
                yield pd.DataFrame({name: [values.tobytes()] for name, values in columns.items()})

    return queries.mapInPandas(blocks, "query_ids binary, least binary, queries binary")


def score_bounds(batches: Iterator[pd.DataFrame], low: np.ndarray, width: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For some queries and a block of cells at a time: query ids, least scores, vector ids, lower bounds, and how far the upper ones lie above."""
    for batch in batches:
        for row in batch.itertuples():
            ids = np.frombuffer(row.ids, "int64")
            cells = np.frombuffer(row.cells, "uint8").reshape(len(ids), -1)
            by_id = np.argsort(ids)
            all_ids, least = np.frombuffer(row.query_ids, "int64"), np.frombuffer(row.least, "int64")
            queries = np.frombuffer(row.queries, "int64").reshape(len(all_ids), -1)
            for at in range(0, len(all_ids), QUERIES):
                part, query_ids = queries[at : at + QUERIES], all_ids[at : at + QUERIES]
                room = part * (width - 1)
                lower = product(part * width, cells) + (part @ low + np.minimum(room, 0).sum(axis=1))[:, None]
                own = by_id[np.searchsorted(ids, query_ids, sorter=by_id).clip(max=len(ids) - 1)]
                held = np.flatnonzero(ids[own] == query_ids)
                lower[held, own[held]] = NO_SCORE
                yield query_ids, least[at : at + QUERIES], ids, lower, np.abs(room).sum(axis=1)


def open_vectors(cells: DataFrame, queries: DataFrame, low: np.ndarray, width: np.ndarray, k: int) -> DataFrame:
    """(query_id, vec_id, upper): the vectors whose cells leave open whether they are among a query's k best, with the upper bound."""

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[bytes, np.ndarray] = {}
        for query_ids, _, _, lower, _ in score_bounds(batches, low, width):
            key = query_ids.tobytes()
            lower = np.hstack([best[key], lower]) if key in best else lower
            best[key] = np.partition(lower, -k, axis=1)[:, -k:] if lower.shape[1] > k else lower
        for key, lower in best.items():
            found = pd.DataFrame({"query_id": np.repeat(np.frombuffer(key, "int64"), lower.shape[1]), "lower": lower.ravel()})
            yield found[found["lower"] > NO_SCORE]

    def reaching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for query_ids, least, ids, lower, room in score_bounds(batches, low, width):
            query, vector = np.nonzero((lower > NO_SCORE) & (lower >= (least - room)[:, None]))
            yield pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[vector], "upper": lower[query, vector] + room[query]})

    def scan(asked: DataFrame, step, columns: str) -> DataFrame:
        return cells.join(F.broadcast(in_query_blocks(asked, len(low)))).mapInPandas(step, columns)

    # What no score can be below; half the range, so that bounds can be taken from it.
    anything = F.lit(int(NO_SCORE) // 2)
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    bounds = scan(queries.withColumn("least", anything), highest, "query_id long, lower long")
    least = bounds.withColumn("n", F.row_number().over(by_bound)).where(F.col("n") <= k).groupBy("query_id").agg(F.min("lower").alias("least"), F.max("n").alias("n"))
    asked = queries.join(least.where(F.col("n") == k), F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "vector", F.coalesce("least", anything).alias("least"))
    return scan(asked, reaching, "query_id long, vec_id long, upper long")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the highest inner product for each query, but not the query's own id.

    Both inputs have vec_id and `vector` (array<long>); other columns are
    ignored. Rows with a null id or vector take no part, and of several rows with
    one id the smallest vector counts. Returns query_id, rank from 1, vec_id and
    score; ties go to the smaller id; a query with fewer than k others gets all.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        df = df.where("vec_id is not null and vector is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        return df.agg(F.min("vector").alias("vector")).checkpoint()

    exact, asked = clean(vectors), clean(queries)
    low, width = component_ranges(exact.unionAll(asked))
    cells = approximate(exact, low, width).checkpoint()
    groups = -(-asked.count() * len(low) * 8 // QUERY_BYTES) or 1
    parts = (asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == i) for i in range(groups))
    found = reduce(DataFrame.unionAll, (open_vectors(cells, part, low, width, k) for part in parts))
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    found = found.withColumn("turn", F.row_number().over(by_bound)).checkpoint()

    def read(some: DataFrame) -> DataFrame:
        pairs = some.join(exact, "vec_id").join(asked.toDF("query_id", "query"), "query_id")
        terms = F.zip_with("vector", "query", lambda a, b: F.coalesce(a * b, F.lit(0)).cast("long"))
        return pairs.select("query_id", "vec_id", F.aggregate(terms, F.lit(0).cast("long"), lambda total, x: total + x).alias("score"))

    first = read(found.where(F.col("turn") <= k)).checkpoint()
    kth = first.groupBy("query_id").agg(F.min("score").alias("kth"))
    rest = read(found.where(F.col("turn") > k).join(kth, "query_id").where("upper >= kth").select("query_id", "vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.unionAll(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest `embeddings` of every twentieth one, over components scaled to whole numbers."""
    vectors = read_columns(spark, folder, "embeddings", "vec_id", "embedding").select("vec_id", scaled(F.col("embedding"), 64).alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
