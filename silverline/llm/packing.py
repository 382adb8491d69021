"""Pack tokenised documents into fixed windows by multiway number differencing.

Documents are taken in runs of a few dozen windows' worth of tokens. Within a run, pieces
start as partitions of their own; the two partitions with the largest imbalance are merged
again and again, the fullest window of one with the emptiest of the other, until a single
partition with nearly equal windows remains. If one exceeds the capacity, the run is
partitioned anew with one more window.
"""

from __future__ import annotations

import functools
import heapq
import os
from array import array
from collections.abc import Iterator
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from silverline.llm.memory import tidy

CAPACITY = 4096
WINDOWS = 32          # windows balanced together
LONGEST_PIECE = 512   # longer documents are cut, so that windows balance closely
SLACK = 32            # tokens a window is left short of its capacity, on average
_CHUNKS_REMEMBERED = 300_000
_CHUNKS_KEPT = 150_000  # from one task to the next
_CHUNKS_JOINED = 50
_TEXTS_AT_ONCE = 500


class ChunkTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space.

    Such a tokenizer never joins text across white space, so each distinct chunk between
    spaces is tokenised once and remembered.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._end_id = end_id
        self._known: dict[str, bytes] = {}

    def forget(self) -> None:
        """Only keep the chunks that came up first, which are the most frequent ones."""
        self._known = dict(islice(self._known.items(), _CHUNKS_KEPT))

    def _encode(self, chunks: list[str]) -> Iterator[bytes]:
        """Ids of each chunk by the tokenizer, which takes a few dozen in one text faster than one by one."""
        groups = [chunks[at:at + _CHUNKS_JOINED] for at in range(0, len(chunks), _CHUNKS_JOINED)]
        joined = self._tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)
        for group, item in zip(groups, joined, strict=True):
            firsts = accumulate((len(chunk) + 1 for chunk in group[:-1]), initial=0)
            bounds = [*map(item.char_to_token, firsts), len(item)]
            if None in bounds:  # a chunk starts with something that has no token
                for single in self._tokenizer.encode_batch_fast(group, add_special_tokens=False):
                    yield array("I", single.ids).tobytes()
            else:
                ids = array("I", item.ids).tobytes()
                yield from (ids[4 * start:4 * end] for start, end in pairwise(bounds))

    def _ids(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, four bytes each, which take a third of the room of Python's numbers."""
        known = self._known
        if len(known) > _CHUNKS_REMEMBERED:
            self.forget()
            known = self._known
        found = list(map(known.get, chunks))
        unseen = [at for at, ids in enumerate(found) if ids is None]
        for first in range(0, len(unseen), 2_000):
            places = unseen[first:first + 2_000]
            for at, ids in zip(places, self._encode([chunks[at] for at in places]), strict=True):
                found[at] = known[chunks[at]] = ids
        return found

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text (null: empty), closed by the end id."""
        parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        chunks = parts.flatten().dictionary_encode()
        # By way of numpy, since Arrow makes Python texts one by one.
        distinct = self._ids(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        table = np.frombuffer(b"".join(distinct), np.uint32)
        # Copy each chunk's ids from the table to the chunk's place in the texts.
        which = chunks.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[which]))
        moved = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = table[np.arange(ends[-1]) + np.repeat(moved, sizes[which])]
        bounds = ends[np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy()))]
        return [np.append(ids[start:end], np.uint32(self._end_id)) for start, end in pairwise(bounds)]


@functools.cache
def _tokenizer(path: str, end_id: int) -> ChunkTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
    return ChunkTokenizer(path, end_id)


def balance(lengths: list[int], windows: int) -> list[list[int]]:
    """Spread pieces over ``windows`` windows with nearly equal sums; piece numbers by window."""
    heap = []
    for piece, length in enumerate(lengths):
        parts = [(length, [piece])] + [(0, [])] * (windows - 1)
        heap.append((-length, piece, parts))
    heapq.heapify(heap)
    order = len(lengths)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = [(x + y, p + q) for (x, p), (y, q) in zip(a, reversed(b), strict=True)]
        merged.sort(key=lambda part: -part[0])
        order += 1
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], order, merged))
    return [pieces for _, pieces in heap[0][2]] if heap else []


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """``balance`` with the fewest windows from the smallest possible count that all fit."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        found = balance(lengths, windows)
        if all(sum(lengths[piece] for piece in pieces) <= capacity for pieces in found):
            return found
        windows += 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2,
                   capacity: int = CAPACITY) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. A document
    is its text's ids and ``end_id``; a null text has only the latter. Returns one row per
    piece: ``doc_id``, ``start`` (ids of the document before it), ``ids`` (little-endian
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Repeated rows
    are packed as often as they come, null ids stay null, and extra columns are ignored.
    """
    @tidy
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer, end_id)
        longest = max(1, min(LONGEST_PIECE, capacity))
        budget = WINDOWS * max(1, capacity - min(SLACK, capacity // 64))
        first = TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                some = ids.slice(at, _TEXTS_AT_ONCE).to_pylist()
                for doc_id, tokens in zip(some, encode(texts.slice(at, _TEXTS_AT_ONCE)), strict=True):
                    start = 0
                    while start < len(tokens):
                        taken = min(longest, len(tokens) - start, budget - held)
                        pieces.append((doc_id, start, tokens[start:start + taken], len(tokens)))
                        start, held = start + taken, held + taken
                        if held == budget:
                            out, first = _windows(pieces, capacity, first)
                            yield out
                            pieces, held = [], 0
        if pieces:
            yield _windows(pieces, capacity, first)[0]
        encode.forget()

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def _windows(pieces: list[tuple], capacity: int, first: int) -> tuple[pa.RecordBatch, int]:
    """The rows of one run of pieces, and the next free sequence id."""
    found = fill_windows([len(piece[2]) for piece in pieces], capacity)
    rows = []
    for number, members in enumerate(found):
        offset = 0
        for member in sorted(members):
            doc_id, start, ids, doc_tokens = pieces[member]
            rows.append((doc_id, start, ids.astype("<u4").tobytes(), doc_tokens, first + number, offset))
            offset += len(ids)
    types = {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
             "sequence_id": pa.int64(), "offset": pa.int64()}
    columns = zip(zip(*rows, strict=True), types.values(), strict=True)
    return (pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=list(types)),
            first + len(found))
