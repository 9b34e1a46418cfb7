"""Near-duplicate documents: a Jaccard join over word shingles, by token groups.

Documents that may be similar are candidates for one another. A task puts some of
them into token groups and stores the union of each group's shingles. A document can
only resemble a member of a group whose union holds enough of its own shingles, so
only those groups are opened and compared one by one.

Candidates come from min-hash bands: documents with a similarity of 0.8 agree on
at least one of BANDS bands but for one pair in two billion, and more similar ones
more surely. Documents that merely share a passage rarely do. Exact copies are one
member, whatever their number.

Tables with a row for each document, shingle band or link are joined by sorting both
sides. While they are small Spark would rather broadcast them, and the driver would
hold one such table for each join and round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.shingles import PLACE, mixed, shingle_sets
from geoheat.llm.text import read_columns
from geoheat.session import ensure_checkpoint_dir

#: Least similarity of linked documents, in hundredths.
SIMILARITY = 80
BANDS, ROWS = 41, 4
#: Sets whose shingles are united for the bound, and cells of a matrix of sets by shingles.
TOKEN_GROUP, MATRIX = 16, 1 << 23
#: Load of a block of texts: one for each text and one for every LOAD shingles. A task compares two blocks.
BLOCK, LOAD = 500, 400
#: Times a large group is dealt anew into blocks to find its main cluster.
DEALS = 3
#: Shingles sketched at a time, so that they stay in the processor's cache.
SKETCHED = 1 << 17


def min_hash_bands(sets: list[np.ndarray]) -> np.ndarray:
    """A row of BANDS keys for each non-empty set; similar sets share some."""
    tokens = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype="uint64")).reshape(2, BANDS, ROWS)
    keys = np.empty((len(sets), BANDS), "uint64")
    for band in range(BANDS):
        key = np.full(len(sets), band, "uint64")
        for row in range(ROWS):
            least = np.minimum.reduceat((tokens ^ seeds[0, band, row]) * (seeds[1, band, row] | np.uint64(1)), starts)
            key = mixed(key + least * PLACE[row])
        keys[:, band] = key
    return keys.view("int64")


def least_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position the smallest id it reaches over the links a[i] - b[i]."""
    least = ids.copy()
    while True:
        before = least.copy()
        lower = np.minimum(least[a], least[b])
        np.minimum.at(least, a, lower)
        np.minimum.at(least, b, lower)
        if (least == before).all():
            return least


def link_similar(ids: np.ndarray, sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For each non-empty set the smallest id it reaches by links; sets with one id are linked."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, tokens, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[tokens] > 1  # a shingle of one set adds to no overlap
    rows, (_, tokens) = rows[shared], np.unique(tokens[shared], return_inverse=True)
    order = np.argsort(tokens, kind="stable")
    rows, tokens = rows[order], tokens[order]
    width = max(1, MATRIX // len(sets))

    def matrices() -> Iterator[np.ndarray]:
        """Sets by shingles, 1 where a set has one, some shingles at a time."""
        for first in range(0, tokens[-1] + 1 if len(tokens) else 0, width):
            part = slice(*np.searchsorted(tokens, [first, first + width]))
            has = np.zeros((len(sets), min(width, tokens[-1] + 1 - first)), "float32")
            has[rows[part], tokens[part] - first] = 1
            yield has

    # Sets with close smallest hashes are often similar: they make a token group.
    groups = np.array_split(np.argsort([s[0] for s in sets], kind="stable"), -(-len(sets) // TOKEN_GROUP))
    bound = np.zeros((len(sets), len(groups)), "float32")
    for has in matrices():
        bound += has @ np.stack([has[g].max(axis=0) for g in groups]).T
    opened = [(np.flatnonzero(100 * b >= similarity * sizes), g) for b, g in zip(bound.T, groups)]
    overlaps = [np.zeros((len(q), len(g)), "float32") for q, g in opened]
    for has in matrices():
        for overlap, (q, g) in zip(overlaps, opened):
            overlap += has[q] @ has[g].T
    by_id = np.argsort(ids, kind="stable")
    same = np.flatnonzero(ids[by_id][1:] == ids[by_id][:-1])
    left, right = [by_id[same]], [by_id[same + 1]]
    for overlap, (q, g) in zip(overlaps, opened):
        i, j = np.nonzero(100 * overlap >= similarity * (sizes[q][:, None] + sizes[g] - overlap))
        left.append(q[i])
        right.append(g[j])
    return least_linked(ids, np.concatenate(left), np.concatenate(right))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(id, group) of every end of `edges` (src, dst): the smallest id it is connected to.

    In each round a vertex links all its neighbours to the smallest of them, until
    only stars are left. Rounds move each link three times and end after about the
    logarithm of the longest path.
    """
    before = None
    while True:
        both = edges.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e")).select("e.*")
        least = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("group"))
        hung = both.join(least.hint("merge"), "src").select(F.explode(F.array("src", "dst")).alias("src"), F.col("group").alias("dst"))
        edges = hung.where("src > dst").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == before:
            return edges.select(F.explode(F.array("src", "dst")).alias("id"), F.col("dst").alias("group")).distinct()
        before = now


def compare(texts: DataFrame) -> DataFrame:
    """Links (src, dst), src > dst, between the similar ones of `texts` (id, text, task) that share a task."""

    def link(task: pd.DataFrame) -> pd.DataFrame:
        ids = task["id"].to_numpy("int64")
        found = pd.DataFrame({"src": ids, "dst": link_similar(ids, list(shingle_sets(task["text"])))})
        return found[found["src"] > found["dst"]].drop_duplicates()

    return texts.where(F.col("text").rlike(r"[^\x09-\x0D\x20]")).groupBy("task").applyInPandas(link, "src long, dst long")


def link_groups(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """(id, group): the smallest id that each text of `grouped` (id, n, group) with a link reaches.

    A group of up to one block is compared in one task. A larger one is dealt into
    blocks a few times, which joins most of its similar texts into one main cluster.
    Then every text outside that cluster meets every block of its group, so no link
    is missed and no task holds more than two blocks.
    """
    load = F.sum(1 + F.col("n") / LOAD)
    sizes = grouped.groupBy("group").agg(F.ceil(load / BLOCK).cast("int").alias("blocks"))
    placed = grouped.join(sizes.hint("merge"), "group").checkpoint()

    def block(deal: Column | int, blocks: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(deal) if isinstance(deal, int) else deal), F.col(blocks)).cast("int")

    deals = F.sequence(F.lit(1), F.when(F.col("blocks") > 1, DEALS).otherwise(1))
    dealt = placed.select("id", "group", "blocks", F.explode(deals).alias("deal"))
    dealt = dealt.select("id", F.struct("group", "deal", block(F.col("deal"), "blocks").alias("block")).alias("task"))
    links = compare(docs.join(dealt.hint("merge"), F.col("doc_id") == F.col("id")).select("id", "text", "task")).checkpoint()

    large = placed.where("blocks > 1").join(smallest_reachable(links).withColumnRenamed("group", "cluster").hint("merge"), "id", "left")
    large = large.withColumn("cluster", F.coalesce("cluster", "id"))
    clusters = large.groupBy("group", "cluster").agg(load.alias("load"))
    main = clusters.groupBy("group").agg(F.max_by("cluster", F.struct("load", "cluster")).alias("main"), (F.sum("load") - F.max("load")).alias("rest"))
    main = main.where("rest > 0").select("group", "main", F.ceil(F.col("rest") / BLOCK).cast("int").alias("parts"))

    def pairs(count: str, pair: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), pair)

    own, part = block(0, "blocks"), block(0, "parts")
    meets = F.when(F.col("cluster") == F.col("main"), F.array().cast("array<struct<block:int,part:int>>")).otherwise(
        pairs("blocks", lambda b: F.struct(b.alias("block"), part.alias("part")))
    )
    tasks = F.array_distinct(F.concat(pairs("parts", lambda p: F.struct(own.alias("block"), p.alias("part"))), meets))
    crossed = large.join(main, "group").select("id", "group", F.explode(tasks).alias("at"))
    crossed = crossed.select("id", F.struct("group", "at.block", "at.part").alias("task"))
    across = compare(docs.join(crossed.hint("merge"), F.col("doc_id") == F.col("id")).select("id", "text", "task"))
    return smallest_reachable(links.union(across).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of each document: doc_id, n_shingles and component_id.

    `docs` has doc_id (a whole number) and text; other columns are ignored. One
    row per input row. component_id is the smallest doc_id reachable by links, the
    document's own if it has none. Null, empty and blank texts have no shingles and
    no links. Rows that share a doc_id are one document with several texts; rows
    with a null doc_id get the group of an exact copy that has an id, or null.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(ids: list, sets: list[np.ndarray]) -> pd.DataFrame:
            full = [s for s in sets if len(s)]
            has = np.array([len(s) > 0 for s in sets])
            out = pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "n": [len(s) for s in sets], "k1": 0, "k2": 0, "bands": None})
            if full:
                tokens, starts = np.concatenate(full), np.cumsum([0, *map(len, full[:-1])])
                out.loc[has, "k1"] = np.add.reduceat(mixed(tokens), starts).view("int64")
                out.loc[has, "k2"] = np.bitwise_xor.reduceat(mixed(tokens + PLACE[0]), starts).view("int64")
                bands = iter(min_hash_bands(full))
                out["bands"] = [next(bands) if h else None for h in has]
            return out

        for batch in batches:
            ids, sets, size = [], [], 0
            for doc, found in zip(batch["doc_id"], shingle_sets(batch["text"])):
                ids.append(None if pd.isna(doc) else int(doc))
                sets.append(found)
                size += len(found)
                if size > SKETCHED:
                    yield rows(ids, sets)
                    ids, sets, size = [], [], 0
            if ids:
                yield rows(ids, sets)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = docs.mapInPandas(sketch, "doc_id long, n long, k1 long, k2 long, bands array<long>").checkpoint()
    rows = sketches.drop("bands")
    # Both `sets` and `shared` are written before they are joined, so that Spark can split the join where one group of copies fills a task.
    sets = rows.where("n > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("id")).checkpoint()
    members = sketches.join(sets.hint("merge"), ["k1", "k2"]).where(F.col("doc_id") == F.col("id"))
    keys = members.select("id", F.explode_outer("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key", "first").checkpoint()
    edges = keys.join(shared.hint("merge"), "key").where("id > first").select(F.col("id").alias("src"), F.col("first").alias("dst")).distinct()
    groups = smallest_reachable(edges)
    linked = link_groups(docs, members.select("id", "n").join(groups.hint("merge"), "id"))
    return (
        rows.join(sets.hint("merge"), ["k1", "k2"], "left")
        .join(linked.hint("merge"), "id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("group", "id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every text in `documents`."""
    return near_duplicates(read_columns(spark, folder, "documents", "doc_id", "text"))
