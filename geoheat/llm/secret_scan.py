"""Scan of texts for credentials, told apart from widely copied examples by who holds them.

Patterns find assignments, access keys and long hexadecimal strings. Random-looking
strings elsewhere are candidates too: their hashes are counted over the whole
corpus by distinct owner and repository, a copied text only once. One that several
owners or many repositories hold is a copied example; any other looks like a live
credential and is added.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.spans import SPAN, count_kind, joined
from geoheat.llm.text import hex_digest, read_columns
from geoheat.session import ensure_checkpoint_dir

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: An assignment holds one of these, in lower case.
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may be credentials though no pattern names them.
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Bits a character of a random-looking string has at least.
MIN_ENTROPY = 3.5
#: A string that more owners or more repositories than this hold is a copied example.
MAX_OWNERS, MAX_REPOSITORIES = 1, 10
#: Equal texts of so many words are copies of one; shorter ones may have been written more than once.
COPY_WORDS = 8


def entropy(value: str) -> float:
    """Bits per character, from the character counts."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def looks_random(value: str) -> bool:
    kinds = (any(map(str.isdigit, value)), any(map(str.islower, value)), any(map(str.isupper, value)))
    return all(kinds) and entropy(value) >= MIN_ENTROPY


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of each candidate; kinds count from 0 as in KINDS."""
    found = []
    lower = text.lower()
    if any(h in lower for h in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    # Both go from left to right, so each known span is looked at once.
    taken = sorted((s, e) for s, _, e, _ in found)
    at = reached = 0
    for m in RANDOM.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reached = max(reached, taken[at][1])
            at += 1
        if reached <= m.start() and looks_random(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return found


def copy_group(text: str, row: int) -> int:
    """A number that copies of a text share; a text too short to tell has that of its row."""
    if len(text.split(None, COPY_WORDS - 1)) < COPY_WORDS:
        return row
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Credentials in each text, and how widely each candidate is held.

    `docs` has doc_id, text and the columns that name a row's owner and
    repository. Returns one row per input row: doc_id, `base` (spans the patterns
    give), `spans` (those and owner-specific random strings), `n_examples`
    (candidates that are widely copied) and `n_live` (the others). Null text is
    empty. Rows with a null owner share one unnamed owner. Of copies of a text, only
    the one with the first owner and repository counts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            found = [[{"start": s, "kind": k, "end": e, "value": v} for s, k, e, v in find_secrets(t or "")] for t in batch["text"]]
            copies = [copy_group(t, row + i) if f else row + i for i, (t, f) in enumerate(zip(batch["text"], found))]
            yield pd.DataFrame(
                {"row": range(row, row + len(batch)), "doc_id": batch["doc_id"], "owner": batch["owner"], "repo": batch["repo"], "copy": copies, "found": found}
            )
            row += len(batch)

    hashed = F.transform("found", lambda f: F.struct(f["start"], f["kind"], f["end"], F.sha2(f["value"].cast("binary"), 256).alias("hash")))
    rows = (
        docs.select("doc_id", "text", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.col(repository).cast("string").alias("repo"))
        .mapInPandas(scan, f"row long, doc_id {id_type}, owner string, repo string, copy long, found array<struct<start:int,kind:int,end:int,value:string>>")
        .select("row", "doc_id", "owner", "repo", "copy", hashed.alias("found"))
        .checkpoint()
    )
    each = rows.select("row", "owner", "repo", "copy", F.explode_outer("found").alias("f")).where("f is not null").select("row", "owner", "repo", "copy", "f.*")
    # Distinct owners and repositories are counted in steps, so that a value that many rows hold is never in one task.
    texts = each.groupBy("hash", "copy").agg(F.min(F.struct("owner", "repo")).alias("first")).select("hash", "first.*")
    # Written before the join, so that Spark can split the join where one value fills a task.
    owners = (
        texts.groupBy("hash", "owner")
        .agg(F.count_distinct("repo").alias("repos"))
        .groupBy("hash")
        .agg(F.count("*").alias("n_owners"), F.sum("repos").alias("n_repos"))
        .checkpoint()
    )
    live = (F.col("n_owners") <= MAX_OWNERS) & (F.col("n_repos") <= MAX_REPOSITORIES)
    judged = (
        each.join(owners, "hash")
        .groupBy("row")
        .agg(
            F.collect_list(F.when(live & (F.col("kind") == 3), F.struct("start", "kind", "end"))).alias("added"),
            F.count_if(~live).alias("n_examples"),
            F.count_if(live).alias("n_live"),
        )
    )
    base = F.transform(F.filter("found", lambda f: f["kind"] < 3), lambda f: F.struct(f["start"], f["kind"], f["end"]).cast(SPAN))
    return rows.join(judged, "row", "left").select(
        "doc_id",
        base.alias("base"),
        F.concat(base, F.coalesce("added", F.array().cast(f"array<{SPAN}>"))).alias("spans"),
        F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of `documents`: credentials by kind, and all spans that look live."""
    found = scan_secrets(read_columns(spark, folder, "documents", "doc_id", "text", "source"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("base"), i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])),
        hex_digest(joined(F.col("base"), KINDS)).alias("base_sha256"),
        joined(F.col("spans"), KINDS).alias("spans"),
        "n_examples",
        "n_live",
    )
