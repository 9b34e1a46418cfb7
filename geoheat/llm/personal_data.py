"""Personal data in texts: by pattern, and by the contexts in which known entities appear.

E-mail and IP addresses, card and phone numbers are found by their form. They
seed a bootstrapped search: the words before a known entity are a lexical pattern;
a pattern is as good as the share of known entities among all that follows it in the
whole corpus, ordinary words included, and an unknown identifier as likely as the
patterns it follows. Scores pass back and forth over this graph of patterns and
instances. Only then are texts searched for what else follows the patterns that end
with high confidence: that is personal data too.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.spans import SPAN, count_kind, joined
from geoheat.llm.text import hex_digest, read_columns
from geoheat.session import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone", "other"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match starts where a run of digits does, so the look-behind only saves tries inside long runs.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Groups of digits in a row, and other words with a digit, may be identifiers.
DIGITS = re.compile(
    r"""(?<![^\s"'(\[{<+])[0-9]++(?:(?:[ ./-]|\)[ -]?|\x20[(-]\x20?)[0-9]++)+(?=["')\]}>.,;:!?]*(?:\s|$))|[0-9]\S*"""
)
#: Characters around a word that are not part of it.
AROUND = "\"'()[]{}<>.,;:!?"
CONTEXT = re.compile(r"[^\s]+")

#: Characters before an identifier that are searched for its context, and the words taken.
CONTEXT_CHARS, CONTEXT_WORDS = 60, 2
#: Characters of the shortest unknown identifier.
LEAST_CHARS = 4
#: Steps of scoring, distinct known entities a pattern follows at least, and its least confidence.
ROUNDS, MIN_SEEDS, MIN_CONFIDENCE = 3, 3, 0.6
#: Hash buckets by which a scan passes over most words that follow no trusted pattern.
BUCKETS = 1 << 20


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the entities known by form; kinds count from 0 as in KINDS."""
    found, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        before = text[last : m.start()]
        local = len(before) - len(before.rstrip(LOCAL))
        if local:
            found.append((m.start() - local, 0, m.end()))
            last = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return found


def covering(text: str, spans: list[tuple[int, int, int]]) -> bytearray:
    """A byte per character: 1 inside one of the spans."""
    taken = bytearray(len(text))
    for s, _, e in spans:
        taken[s:e] = b"\1" * (e - s)
    return taken


def find_identifiers(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(start, end) of digit groups in a row and of words with a digit, four characters or longer, that no known entity touches."""
    parts, at = [], 0
    for s, _, e in sorted(known):  # blanked out, so that no row of groups runs into a known entity
        parts += [text[at:s], "\0" * (e - max(at, s))]
        at = max(at, e)
    taken, text = covering(text, known), "".join(parts) + text[at:]
    found, end = [], 0
    for m in DIGITS.finditer(text):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        word = text[start:end].strip(AROUND)
        first = text.index(word, start)
        last = first + len(word)
        if ")" in word and first > start and text[first - 1] == "(":
            first -= 1
        if len(word) >= 4 and 1 not in taken[first:last]:
            found.append((first, last))
    return found


def bucket(words: str) -> int:
    return zlib.crc32(words.encode("utf-8", "replace")) % BUCKETS


def find_words(text: str, found: list[tuple[int, int, int]], filled: bytes) -> list[tuple[int, int]]:
    """(start, end) of other words, where `filled` has the buckets of their context and its last word."""
    words, before, taken = [], "", covering(text, found)
    for m in CONTEXT.finditer(text):
        word = m[0]
        bare = word.lstrip(AROUND)
        lead = word[: len(word) - len(bare)]
        if filled[bucket((lead or before).lower())]:
            start = m.start() + len(lead)
            end = start + len(bare.rstrip(AROUND))
            if end > start and 1 not in taken[start:end] and filled[bucket(context(text, start) or "")]:
                words.append((start, end))
        before = word
    return words


def context(text: str, start: int) -> str | None:
    """The last words before `start` on its line, lower-cased; null where there are fewer."""
    before = text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2].lower()
    words = CONTEXT.findall(before)[-CONTEXT_WORDS:]
    return " ".join(words) if len(words) == CONTEXT_WORDS else None


def find_followers(text: str, filled: bytes) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str]]]:
    """The known entities of a text, and (start, end, pattern) of all else that follows a pattern in `filled`."""
    known = find_entities(text)
    if not filled:
        return known, []
    spans = known + [(s, 4, e) for s, e in find_identifiers(text, known)]
    others = [(s, e) for s, _, e in spans[len(known) :]] + find_words(text, spans, filled)
    followers = [(s, e, context(text, s)) for s, e in others]
    return known, [f for f in followers if f[2] and filled[bucket(f[2])]]


def pattern_buckets(patterns: DataFrame) -> bytes:
    """A byte per bucket: 1 for those of the patterns and of their last words; empty if there are none."""
    hashed = patterns.select(F.explode(F.array("pattern", F.substring_index("pattern", " ", -1))).alias("words"))
    filled = bytearray(BUCKETS)
    for b in hashed.select((F.crc32(F.col("words").cast("binary")) % BUCKETS).alias("bucket")).distinct().toPandas()["bucket"]:
        filled[b] = 1
    return bytes(filled) if any(filled) else b""


def learn_edges(docs: DataFrame) -> DataFrame:
    """What follows which pattern, from known entities and from words with digits: pattern, instance, known, n occurrences."""

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = []
            for text in batch["text"].dropna():
                known = find_entities(text)
                spans = known + [(s, 4, e) for s, e in find_identifiers(text, known)]
                pairs += [(context(text, s), text[s:e].lower(), k < 4) for s, k, e in spans]
            yield pd.DataFrame(pairs, columns=["pattern", "instance", "known"])

    pairs = docs.select("text").mapInPandas(follow, "pattern string, instance string, known boolean").where("pattern is not null")
    return pairs.groupBy("pattern", "instance").agg(F.max("known").alias("known"), F.count("*").alias("n"))


def count_words_behind(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """pattern and n_words: how often a word that is no entity and has no digit follows it, in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(pattern_buckets(patterns))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = Counter()
        for batch in batches:
            for text in batch["text"].dropna() if shared.value else ():
                known = find_entities(text)
                spans = known + [(s, 4, e) for s, e in find_identifiers(text, known)]
                totals.update(context(text, s) for s, _ in find_words(text, spans, shared.value))
        yield pd.DataFrame(totals.items(), columns=["pattern", "n"]).astype({"pattern": object, "n": "int64"})

    counted = docs.select("text").mapInPandas(count, "pattern string, n long")
    return counted.join(patterns, "pattern", "left_semi").groupBy("pattern").agg(F.sum("n").alias("n_words"))


def score_patterns(edges: DataFrame, words: DataFrame) -> DataFrame:
    """Patterns worth trusting, from the edges of `learn_edges` and the counts of `count_words_behind`.

    Known instances keep score 1 and ordinary words 0. Patterns take the mean score of all
    that follows them, by occurrence, shrunk towards 0 while that is little; unknown
    instances take the mean of their patterns. Returns pattern.
    """
    edges = edges.join(words, "pattern", "left").fillna(0, ["n_words"])
    ranked = edges.withColumn("score", F.col("known").cast("double"))
    for step in range(ROUNDS):
        confidence = F.sum(F.col("score") * F.col("n")) / (F.sum("n") + F.max("n_words") + 1)
        patterns = ranked.groupBy("pattern").agg(confidence.alias("confidence"))
        if step < ROUNDS - 1:
            instances = edges.join(patterns, "pattern").groupBy("instance").agg(F.avg("confidence").alias("mean"))
            ranked = edges.join(instances, "instance").withColumn("score", F.when(F.col("known"), 1.0).otherwise(F.col("mean")))
    return patterns.where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text: doc_id, `base` (spans found by form) and `spans` (all), one row per input row.

    Null text is empty. Spans are (start, kind, end) in code points, the end exclusive.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    edges = learn_edges(docs).checkpoint()
    seeded = edges.where("known").groupBy("pattern").count().where(F.col("count") >= MIN_SEEDS).select("pattern").checkpoint()
    own_edges = edges.join(seeded, "pattern", "left_semi")
    trusted = score_patterns(own_edges, count_words_behind(docs, seeded).checkpoint()).checkpoint()
    shared = docs.sparkSession.sparkContext.broadcast(pattern_buckets(trusted))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            base, more = [], []
            for text in batch["text"]:
                known, others = find_followers(text or "", shared.value)
                base.append([{"start": s, "kind": k, "end": e} for s, k, e in known])
                more.append([{"start": s, "end": e, "pattern": p} for s, e, p in others if e - s >= LEAST_CHARS])
            yield pd.DataFrame({"row": range(row, row + len(batch)), "doc_id": batch["doc_id"], "base": base, "more": more})
            row += len(batch)

    rows = docs.select("doc_id", "text").mapInPandas(
        scan, f"row long, doc_id {id_type}, base array<{SPAN}>, more array<struct<start:int,end:int,pattern:string>>"
    ).checkpoint()
    taken = rows.select("row", F.inline("more")).join(trusted, "pattern", "left_semi")
    added = taken.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(4).alias("kind"), "end")).alias("added"))
    return rows.join(added, "row", "left").select("doc_id", "base", F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))).alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of `documents`: entities by kind, and all spans of personal data."""
    found = find_personal_data(read_columns(spark, folder, "documents", "doc_id", "text"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("base"), i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])),
        hex_digest(joined(F.col("base"), KINDS)).alias("base_sha256"),
        joined(F.col("spans"), KINDS).alias("spans"),
    )
