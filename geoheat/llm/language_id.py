"""Language of texts, and of the spans of a text that mixes languages.

The script of a word's letters narrows the languages it can be in. Counts of
letter trigrams per language, learned from labelled texts, score the rest. The
Viterbi path over the words, with a penalty for each change of language, labels
the spans; the language that holds most letters is the text's.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.shingles import mixed
from geoheat.llm.text import read_columns
from geoheat.llm.tokens import REMEMBERED, chunks

UNDETERMINED = "und"
#: Labelled texts learned from per language, at most about so many, chosen by a hash of their row.
TRAINING_TEXTS = 4_000
#: Hash buckets for letter trigrams.
BUCKETS = 1 << 16
#: What a change of language costs, in units of log-probability.
SWITCH_PENALTY = 12.0
#: A word's trigrams overlap, so each counts for less than an independent one.
GRAM_WEIGHT = 0.4
#: What a language loses for a word in a script it is not written in.
OUTSIDE_SCRIPT = 1000.0
#: Share of a language's own words that a script it is written in has at least.
SCRIPT_SHARE = 0.001
#: Words are runs of letters; number signs such as ½ or Ⅷ are none.
LETTERS = regex.compile(r"\p{L}+")

#: First and last code point of the scripts told apart; letters outside are of script "other".
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}


def script(letter: str) -> str:
    code = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= code <= b for a, b in ranges)), "other")


def gram_buckets(words: list[str]) -> np.ndarray:
    """Hash buckets of the words' letter trigrams, ends marked; a word of n letters has n of them."""
    marked = np.frombuffer(("^" + "$^".join(words) + "$").encode("utf-32-le"), "<u4").astype("uint64")
    hashes = mixed(marked[:-2] + (marked[1:-1] << np.uint64(21)) + (marked[2:] << np.uint64(42))) % np.uint64(BUCKETS)
    ends = np.cumsum([len(w) + 2 for w in words])
    inside = np.ones(len(marked), bool)
    inside[ends - 1] = inside[ends - 2] = False
    return hashes[inside[:-2]].astype("int64")


@dataclass
class LanguageModel:
    """Log-probabilities of letter trigrams per language, and the languages each script is used for."""

    languages: list[str]
    scores: np.ndarray
    scripts: dict[str, np.ndarray]

    def chunk_scores(self, texts: list[str]) -> np.ndarray:
        """A row per text: its log-probability in each language against the best one, then its letters."""
        found = [LETTERS.findall(t.lower()) for t in texts]
        words = [w for own in found for w in own]
        total = np.zeros((len(texts), len(self.languages) + 1), "float32")
        if not words:
            return total
        letters = np.array([len(w) for w in words])
        own = GRAM_WEIGHT * np.add.reduceat(self.scores[gram_buckets(words)], np.cumsum(letters) - letters)
        script_of = {letter: script(letter) for letter in {w[0] for w in words}}
        scripts = np.array([script_of[w[0]] for w in words])
        for name, used in self.scripts.items():
            own[np.ix_(scripts == name, ~used)] -= OUTSIDE_SCRIPT
        np.add.at(total, np.repeat(np.arange(len(texts)), [len(f) for f in found]), np.column_stack([own, letters]).astype("float32"))
        total[:, :-1] -= total[:, :-1].max(axis=1, keepdims=True)
        return total


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from columns text and lang; rows with a null in either are ignored.

    Other columns only tell rows with equal texts apart. Each language is learned from
    about `texts` rows, or from all it has, however few they are among the others.
    """
    labelled = labelled.where("text is not null and lang is not null")
    shares = labelled.groupBy("lang").agg((F.lit(float(texts)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 52)) / float(1 << 52)
    chosen = labelled.withColumn("place", place).join(F.broadcast(shares), "lang").where("place < share")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["text"]:
                if words := LETTERS.findall(" ".join(own).lower()):
                    buckets, n = np.unique(gram_buckets(words), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "script": "", "bucket": buckets, "n": n})
                    for letter, k in Counter(w[0] for w in words).items():
                        yield pd.DataFrame({"lang": [lang], "script": [script(letter)], "bucket": [0], "n": [k]})

    counted = (
        chosen.select("text", "lang").mapInPandas(count, "lang string, script string, bucket int, n long")
        .groupBy("lang", "script", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["lang"].unique())
    seen = np.full((BUCKETS, len(languages)), 0.5)
    scripts: dict[str, np.ndarray] = {}
    for i, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        grams = own[own["script"] == ""]
        seen[grams["bucket"], i] += grams["n"]
        words = own[own["script"] != ""]
        for name, n in zip(words["script"], words["n"]):
            scripts.setdefault(name, np.zeros(len(languages), bool))[i] = n >= SCRIPT_SHARE * words["n"].sum()
    return LanguageModel(languages, np.log(seen / seen.sum(axis=0)), scripts)


def best_paths(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word: the Viterbi path of each text, all texts in step.

    `scores` has a row per word and a column per language; text i has
    `lengths[i]` rows from `starts[i]` on.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts longer than each position
    n = scores.shape[1]
    number = np.min_scalar_type(n)
    back = np.empty(scores.shape, number)
    stay = np.arange(n, dtype=number)
    value = np.zeros((len(starts), n))
    for t in range(longest):
        k = active[t]
        rows, v = starts[:k] + t, value[:k]
        top = v.argmax(axis=1)
        switch = v[np.arange(k), top][:, None] - (penalty if t else 0)
        back[rows] = np.where(v >= switch, stay, top[:, None].astype(number))
        value[:k] = np.maximum(v, switch) + scores[rows]
    path, now = np.zeros(len(scores), number), value.argmax(axis=1) if len(value) else value
    for t in range(longest - 1, -1, -1):
        k = active[t]
        rows = starts[:k] + t
        path[rows] = now[:k]
        now[:k] = back[rows, now[:k]]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each text: doc_id, lang, score and spans, one row per input row.

    `score` is the share of the text's letters that lie in spans of `lang`.
    `spans` are (first word, number of words, language) in order, over words
    separated by spaces and line breaks. Null texts and texts without a letter
    have language `und`, score 0 and no spans; so has every text if nothing was
    learned.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = docs.sparkSession.sparkContext.broadcast(vars(model))

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(**known.value)
        n = len(model.languages)
        numbers: dict[str, bytes] = {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                texts = [chunks(t) if t and n else [] for t in part["text"]]
                if len(numbers) > REMEMBERED:
                    numbers.clear()
                if new := list(set().union(*texts).difference(numbers)):
                    numbers.update(zip(new, map(bytes, model.chunk_scores(new))))
                words = [list(map(numbers.__getitem__, t)) for t in texts]
                lengths = np.array([len(w) for w in words])
                starts = np.cumsum(lengths) - lengths
                table = np.frombuffer(b"".join(b"".join(w) for w in words), "float32").reshape(-1, n + 1)
                path, letters = best_paths(table[:, :n], starts, lengths), table[:, n]
                out = []
                for start, length in zip(starts, lengths):
                    own, weight = path[start : start + length], letters[start : start + length]
                    if not weight.any():
                        out.append((UNDETERMINED, 0.0, []))
                        continue
                    share = np.bincount(own, weight, n)
                    best = int(share.argmax())
                    firsts = np.flatnonzero(np.diff(own, prepend=n + 1))
                    spans = [
                        {"first": int(a), "words": int(b - a), "lang": model.languages[own[a]]} for a, b in zip(firsts, [*firsts[1:], length])
                    ]
                    out.append((model.languages[best], float(share[best] / share.sum()), spans))
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].to_numpy(), "lang": [o[0] for o in out], "score": [o[1] for o in out], "spans": [o[2] for o in out]}
                )

    return docs.select("doc_id", "text").mapInPandas(
        identify, f"doc_id {id_type}, lang string, score double, spans array<struct<first:int,words:int,lang:string>>"
    )


def held_out(doc_id: str = "doc_id"):
    """Every third document, by a hash of its id, is kept from learning; none with a null id is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text in `documents`, learned from those whose label is not held out."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", F.size("spans").alias("n_spans")
    )
