"""Packing of documents into training sequences of bounded length, in their order.

Each task lays its documents end to end and chooses where to cut the stream into
sequences by dynamic programming. Cuts fall at ends of documents or sentences;
the plan with the least padding plus penalties for cut documents wins. The best
previous cut for a position lies in a sliding window, so a queue that keeps its
candidates in order of cost finds it in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from geoheat.llm.text import read_columns
from geoheat.llm.tokens import Remembered, chunk_encoder, chunks, read_vocabulary

LIMIT = 2048
#: Tokens of padding that cutting a document inside is worth.
CUT_PENALTY = 8
#: Tokens planned at once; a task holds no more than this and one document.
PLANNED = 1 << 19
END = (1).to_bytes(4, "little")

PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def plan_cuts(ends: list[int], inside: list[bool], limit: int = LIMIT, penalty: int = CUT_PENALTY) -> list[int]:
    """The chosen positions among `ends`, the last one included.

    `ends` are rising positions where the stream may be cut, at most `limit`
    apart; `inside` says whether each lies inside a document. A sequence costs
    its padding to `limit`, or nothing if its length is a power of two.
    """
    at, cost, back = [0, *ends], [0] * (len(ends) + 1), [0] * (len(ends) + 1)
    where = {0: 0}
    powers = [1 << k for k in range(limit.bit_length()) if 1 << k <= limit]
    queue = deque([0])  # candidates for the previous cut, cheapest cost + position first
    for j in range(1, len(at)):
        end = at[j]
        while at[queue[0]] < end - limit:
            queue.popleft()
        i = queue[0]
        best = cost[i] + limit - (end - at[i])
        for p in powers:
            k = where.get(end - p)
            if k is not None and cost[k] < best:
                best, i = cost[k], k
        cost[j] = best + (penalty if inside[j - 1] else 0)
        back[j], where[end] = i, j
        total = cost[j] + end
        while queue and cost[queue[-1]] + at[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def cut_points(lengths: list[int], limit: int = LIMIT) -> list[int]:
    """Ends of sentences of the given token lengths; a longer one than `limit` may also be cut inside."""
    ends, at = [], 0
    for n in lengths:
        while n > limit:
            at, n = at + limit, n - limit
            ends.append(at)
        if n:
            at += n
            ends.append(at)
    return ends


def sentences(text: str) -> list[str]:
    """The text cut at line breaks and at spaces after a full stop, exclamation or question mark."""
    for mark in ".!?":
        text = text.replace(f"{mark} ", f"{mark}\n")
    return text.split("\n")


def pack_documents(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """Pieces of documents and their places in sequences of at most `limit` tokens.

    `docs` has doc_id and text; other columns are ignored. Each document's ids
    end with id 1; a null or empty text has that id alone. Rows with one
    doc_id are packed each for itself. One row per piece: where it starts in its
    document, its length, a CRC-32 of its ids, the document's tokens, its
    sequence and its place there. A sequence lies within one task, and a task
    that runs again gives the same ones.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = chunk_encoder(vocabulary)
        ids_of = Remembered(lambda chunk: b"".join(i.to_bytes(4, "little") for i in encode(chunk)))
        sequence = TaskContext.get().partitionId() << 36
        waiting: list[tuple[object, int, int, bytes]] = []  # document, its tokens, ids before these, ids
        ends: list[int] = []
        inside: list[bool] = []
        size = 0

        def flush(last: bool) -> pd.DataFrame:
            nonlocal waiting, ends, inside, size, sequence
            cuts = plan_cuts(ends, inside, limit) if ends else []
            if not last:
                cuts = cuts[:-1] or cuts  # the last sequence waits for more
            rows, at, k, begin = [], 0, 0, 0
            rest = []
            for doc, total, before, ids in waiting:
                done, n = 0, len(ids) // 4
                while done < n and k < len(cuts):
                    take = min(n - done, cuts[k] - at)
                    piece = ids[4 * done : 4 * (done + take)]
                    rows.append((doc, before + done, take, zlib.crc32(piece), total, sequence, at - begin))
                    done, at = done + take, at + take
                    if at == cuts[k]:
                        k, begin, sequence = k + 1, at, sequence + 1
                if done < n:
                    rest.append((doc, total, before + done, ids[4 * done :]))
            keep = [i for i, e in enumerate(ends) if e > at]
            ends, inside = [ends[i] - at for i in keep], [inside[i] for i in keep]
            waiting, size = rest, size - at
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc, text in zip(batch["doc_id"].astype(object), batch["text"]):
                encoded = [b"".join(map(ids_of.__getitem__, chunks(s))) for s in sentences(text or "")]
                encoded[-1] += END
                ids = b"".join(encoded)
                n = len(ids) // 4
                own = cut_points([len(s) // 4 for s in encoded], limit)
                ends += [size + e for e in own]
                inside += [True] * (len(own) - 1) + [False]
                waiting.append((None if pd.isna(doc) else doc, n, 0, ids))
                size += n
                if size >= PLANNED:
                    yield flush(last=False)
        yield flush(last=True)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(pack, PIECES.format(id=id_type))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """`documents` packed into sequences of at most 2048 tokens, one row per piece of a document."""
    return pack_documents(read_columns(spark, folder, "documents", "doc_id", "text"), read_vocabulary())
