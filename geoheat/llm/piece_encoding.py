"""Exact encoding with merge-type piece vocabularies, by backtracking instead of merging.

The ids of a text are fixed by merges: the best-ranked pair of neighbours joins first.
The result is the only sequence of pieces in which each two neighbours, merged anew on
their own, stay as they are. So the encoder walks through the text once, takes the longest
piece that fits beside the last one, and steps back where none does. A prefix of the text
has one encoding only, hence a position that failed never needs a second try.

Pieces hold no word mark except at their start, so no merge crosses into the next word,
and each worker keeps the ids of words it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.text import hex_digest, read_columns
from geoheat.llm.tokens import Remembered

MODEL = "piece_bpe_32k.model"
#: Stands for a space at the start of a word.
MARK = "▁"
WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class PieceEncoder:
    """Ids of texts under a piece model of the merge type with byte fallback; `model` is the file's content."""

    def __init__(self, model: bytes):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        every = range(library.piece_size())
        self.known = len(every)
        self.bytes = [i for i in every if library.is_byte(i)]
        pieces = {library.id_to_piece(i): i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        if len(self.bytes) != 256 or any(map(library.is_unused, every)) or any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the model needs byte fallback, no unused pieces, and word marks at the start of pieces only")
        self.order = {p: -library.get_score(i) for p, i in pieces.items()}
        self.matches = Automaton()
        for piece, i in pieces.items():
            self.matches.add_word(piece, i)
        self.matches.make_automaton()
        # By id: the text, its length, and the longest shorter piece that it starts with, -1 if none.
        self.texts = [library.id_to_piece(i) for i in every]
        self.sizes = [len(t) for t in self.texts]
        self.shorter = [-1] * self.known
        self.characters = Remembered(self.add_character, {p: i for p, i in pieces.items() if len(p) == 1})
        for piece, i in pieces.items():
            if len(piece) > 1:
                self.shorter[i] = next((pieces[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in pieces), None) or self.characters[piece[0]]
        self.histories = Remembered(self.history)
        self.fits = Remembered(self.remerge)
        self.word_ids = Remembered(self.encode_word)

    def add_character(self, character: str) -> int:
        """A number, above all ids, for a character that is no piece."""
        self.texts.append(character)
        self.sizes.append(1)
        self.shorter.append(-1)
        return len(self.texts) - 1

    def history(self, piece: str) -> tuple[list, list] | None:
        """How a piece's first and last symbol grow while its characters merge; None if they never join up.

        Merges go by best score, then leftmost. Each entry is a symbol with the order of the
        next merge anywhere in the piece.
        """
        parts, firsts, lasts = list(piece), [], []
        while True:
            orders = [self.order.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            best = min(orders, default=inf)
            firsts.append((best, parts[0]))
            lasts.append((best, parts[-1]))
            if best == inf:
                return (firsts, lasts) if len(parts) == 1 else None
            at = orders.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def remerge(self, pair: int) -> bool:
        """Whether two neighbours stay apart when both are merged anew, side by side; the left one may be missing (-1)."""
        one, other = (pair >> 32) - 1, pair & 0xFFFFFFFF
        left = self.histories[self.texts[one]] if one >= 0 else ([], [(inf, "")])
        right = self.histories[self.texts[other]]
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (before, last), (after, first) = left[1][i], right[0][j]
            across = self.order.get(last + first, inf) if last else inf
            if across < before and across <= after:
                return False
            if before == after == inf:
                return True
            if before <= after:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a text with word marks for spaces; a character of no piece gives the ids of its bytes."""
        fits, sizes, shorter = self.fits, self.sizes, self.shorter
        longest = [-1] * len(word)
        for end, piece in self.matches.iter(word):
            longest[end - sizes[piece] + 1] = piece
        if -1 in longest:
            longest = [self.characters[c] if piece < 0 else piece for c, piece in zip(word, longest)]
        longest.append(-1)
        failed = None
        found, at, last, piece = [], 0, -1, longest[0]
        while at < len(word):
            while piece >= 0:
                end = at + sizes[piece]
                if fits[last + 1 << 32 | piece] and not (failed and failed[end >> 3] >> (end & 7) & 1):
                    break
                piece = shorter[piece]
            if piece >= 0:
                found.append(piece)
                at, last, piece = end, piece, longest[end]
            else:
                failed = failed or bytearray(len(word) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                at -= sizes[last]
                piece = shorter[found.pop()]
                last = found[-1] if found else -1
        if max(found) < self.known:
            return tuple(found)
        return tuple(chain.from_iterable([p] if p < self.known else [self.bytes[b] for b in self.texts[p].encode()] for p in found))

    def encode(self, text: str) -> list[int]:
        """All ids of a text, without begin or end ids; an empty text has none."""
        return list(chain.from_iterable(map(self.word_ids.__getitem__, WORDS.findall(self.library.normalize(text)))))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of `docs`: doc_id, `ids` of the whole text, and `decoded`, the text the library makes of them.

    Null and empty texts have no ids and decode to an empty text. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(t or "") for t in part["text"].to_pylist()]
                columns = [part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.library.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>, decoded string")


def read_model(tokenizer_dir: str | None = None, name: str = MODEL) -> bytes:
    """The model file's content, read where the job starts; tasks get it with their code."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of `documents`: number of ids, and digests of the ids and of the decoded text."""
    encoded = encode_texts(read_columns(spark, folder, "documents", "doc_id", "text"), read_model())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), hex_digest(ids).alias("ids_sha256"), hex_digest(F.col("decoded")).alias("decoded_sha256"))
