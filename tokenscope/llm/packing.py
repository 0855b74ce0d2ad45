"""Training sequences of several permitted lengths, filled by best-fit.

Pieces of documents are placed longest first, each into the open sequence that it fills best.
If none has room, a new one opens with the length that costs least per token it can be expected
to hold: for every permitted length, the space left is filled on trial from the pieces still to
come. At the end each sequence shrinks to the shortest permitted length that holds its contents.

Every task packs what it reads, in rounds of bounded size, so nothing is shuffled and no source
or group of copies meets in one place. With thousands of pieces a round, best-fit leaves next to
no padding, and packing more of them together would not change that.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenscope.llm.tables import read

LENGTHS = (4096, 8192, 16384, 32768)
ROUND = 200_000          # pieces packed together
#: Most bytes of documents that are packed together.
ROUND_BYTES = 64 << 20
#: Tokens at which attention costs as much as all other layers, and the fixed cost of a sequence in tokens.
ATTENTION, OVERHEAD = 32768, 256


def sequence_cost(length: int) -> float:
    """The relative cost of training on one sequence."""
    return OVERHEAD + length + length * length / ATTENTION


def _filled(space: int, rising: list[int], upto: int) -> int:
    """How much of a space the pieces ``rising[:upto]`` fill, taking the largest that fits each time."""
    left = space
    while upto and left >= rising[0]:
        upto = min(bisect_left(rising, left + 1), upto)
        if not upto:
            break
        upto -= 1
        left -= rising[upto]
    return space - left


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence number of each piece, its first token there, and the length of each sequence."""
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    rising = sizes[order][::-1].tolist()
    number, start = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used, room = [], []
    spaces, with_space = [], defaultdict(list)   # free spaces in order, and the sequences that have them
    for i, at in enumerate(order.tolist()):
        size, left = rising[-1 - i], len(rising) - 1 - i
        fit = bisect_left(spaces, size)
        if fit < len(spaces):
            space = spaces[fit]
            best = with_space[space].pop()
            if not with_space[space]:
                del spaces[fit]
        else:
            best, space = len(used), min(
                (n for n in lengths if n >= size), key=lambda n: sequence_cost(n) / (size + _filled(n - size, rising, left)))
            used.append(0)
            room.append(space)
        number[at], start[at] = best, used[best]
        used[best] += size
        space -= size
        if space:
            if not with_space[space]:
                insort(spaces, space)
            with_space[space].append(best)
    return number, start, np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)


def pack_documents(docs: DataFrame, size: Column | None = None, lengths: tuple[int, ...] = LENGTHS, contents: bool = False) -> DataFrame:
    """Where each document goes: one row per piece of a document.

    ``size`` gives a document's tokens; by default these are the bytes of ``text`` and one end mark, as for
    byte-level models. Documents longer than the longest sequence are cut into pieces of that length and a
    rest. Returns ``doc_id``, ``piece`` (from 0), ``n_tokens``, ``sequence`` (unique number), ``start`` (the
    piece's first token in the sequence) and ``sequence_length``. Null texts count as empty and sizes under 1
    as 1; repeated rows are packed as often as they occur; other columns are ignored; an empty table gives
    an empty table.

    With ``contents`` (for sizes in bytes only) each piece also has its ``content``: the bytes of the text that it
    holds. In order of ``start``, with an end mark wherever ``n_tokens`` has one more, they are the sequence.
    """
    if contents and size is not None:
        raise ValueError("contents are cut by bytes, so their size can't be given")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1 if size is None else F.coalesce(size, F.lit(1))
    longest = max(lengths)

    names = ["doc_id", "piece", "n_tokens", "sequence", "start", "sequence_length"]

    def place(batches: list[pa.RecordBatch], first: int) -> tuple[pa.RecordBatch, int]:
        ids, sizes = _joined(batches)
        sizes = np.maximum(sizes, 1)
        pieces = -(-sizes // longest)
        row = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        tokens = np.minimum(sizes[row] - piece * longest, longest)
        number, start, length = pack(tokens, lengths)
        columns = [ids.take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (piece, tokens, number + first, start, length[number]))]
        if not contents:
            return pa.RecordBatch.from_arrays(columns, names), first + len(length)
        texts = [x or b"" for batch in batches for x in batch["content"].to_pylist()]
        parts = [texts[i][p * longest:(p + 1) * longest] for i, p in zip(row.tolist(), piece.tolist())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], [*names, "content"]), first + len(length)

    def pack_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, first = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= ROUND or sum(b.nbytes for b in held) >= ROUND_BYTES:
                out, first = place(held, first)
                yield out
                held, rows = [], 0
        if rows:
            yield place(held, first)[0]

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece long, n_tokens long, sequence long, start long, sequence_length long" + ", content binary" * contents
    content = [F.col("text").cast("binary").alias("content")] * contents
    return docs.select("doc_id", size.cast("long").alias("size"), *content).mapInArrow(pack_part, schema)


def _joined(batches: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    return pa.concat_arrays([b["doc_id"] for b in batches]), np.concatenate([b["size"].to_numpy(zero_copy_only=False) for b in batches])


def pack_corpus(spark, folder: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack_documents(read(spark, folder, "documents"))
