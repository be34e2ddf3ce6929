"""Sparse incidence of texts and hashed keys, exchanged in packed blocks.

Many corpus questions need, for each key of a text (a shingle, a word), what all
other texts have of it. One row per text and key would make the exchange several
times as large as the corpus. Here each task packs the keys of some thousand
texts, its chunk, by ranges of key values. All pieces of a range, a block, meet in
one group, which answers for every chunk. Blocks have about equal sizes, because
keys are hashes and a chunk sends each key once per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.words import WHITE_SPACE, Words, word_batches

#: Low bits of an entry: the text's number in its chunk. The key has the others.
TEXT_BITS = np.uint64(16)
TEXT_MASK = np.uint64((1 << 16) - 1)
CHUNK_TEXTS = (1 << 16) - (1 << 14)
CHUNK_ENTRIES = 1_000_000
#: Text that shares a block of keys, in bytes.
BLOCK_BYTES = 12 << 20

PACKED = ("block bigint, chunk bigint, entries binary, extra binary, "
          "ids array<bigint>, facts binary")


def entries_of(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Entries that sort by key, then by text."""
    return keys & ~TEXT_MASK | texts.astype(np.uint64)


def squeeze(values: np.ndarray) -> bytes:
    """Values in fewer bytes: those of equal weight lie side by side, compressed."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize)
    return zstandard.ZstdCompressor(level=1).compress(rows.T.tobytes())


def unsqueeze(data: bytes | None, dtype: type | np.dtype) -> np.ndarray:
    """The values that ``squeeze`` packed; none for null."""
    if data is None:
        return np.zeros(0, dtype)
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(dtype).reshape(-1)


def squeeze_sorted(entries: np.ndarray) -> bytes:
    """Sorted entries as their differences, which have fewer bytes."""
    return squeeze(np.diff(entries, prepend=np.uint64(0)))


def count_blocks(docs: DataFrame, text_col: str) -> int:
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return 16 + size // BLOCK_BYTES


def pack_blocks(docs: DataFrame, blocks: int, find: Callable[[Words], tuple[np.ndarray, ...]],
                finish: Callable[..., tuple], lower: bool = True,
                separators: np.ndarray = WHITE_SPACE, squeezed: bool = False) -> DataFrame:
    """Pack the keys of all texts; ``docs`` has ``id``, ``text``, and maybe a number ``carried``.

    ``find`` returns keys, text numbers, and further values of some texts' words.
    ``finish`` gets these for a whole chunk with its ids, and returns sorted
    entries, values that go with them or None, and a row of facts per kind and
    text; it also gets ``carried``, if there is one. The facts travel with the ids in a block of their own, numbered below 0.
    With ``squeezed``, an exchange takes a third less space for some more time.
    """
    pack_entries, pack_extra = (squeeze_sorted, squeeze) if squeezed else (np.ndarray.tobytes, np.ndarray.tobytes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 24
        found, ids, carried, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            all_ids = pa.concat_arrays(ids)
            more = {"carried": pa.concat_arrays(carried).to_numpy(zero_copy_only=False)} if carried else {}
            entries, extra, facts = finish(*map(np.concatenate, zip(*found)), ids=all_ids, **more)
            own = (((entries >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)
            edge = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else own
            ends = np.append(edge[1:], len(own))
            rows = [{"block": int(own[a]), "chunk": chunk, "entries": pack_entries(entries[a:b]),
                     "extra": None if extra is None else pack_extra(extra[a:b])}
                    for a, b in zip(edge, ends)]
            rows.append({"block": -1 - chunk % blocks, "chunk": chunk, "ids": all_ids.to_pylist(),
                         "facts": np.asarray(facts).tobytes()})
            return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("block", pa.int64()), ("chunk", pa.int64()), ("entries", pa.binary()),
                ("extra", pa.binary()), ("ids", pa.list_(pa.int64())), ("facts", pa.binary())]))

        for batch in batches:
            for row, to, words in word_batches(batch.column(1), separators, lower):
                keys, texts, *values = find(words)
                found.append((keys, texts + sum(map(len, ids)), *values))
                ids.append(batch.column(0)[row:to])
                carried += [c[row:to] for c in batch.columns[2:]]
                size += len(keys)
                if size >= CHUNK_ENTRIES or sum(map(len, ids)) >= CHUNK_TEXTS:
                    yield packed()
                    found, ids, carried, size, chunk = [], [], [], 0, chunk + 1
        if ids:
            yield packed()

    return docs.select("id", "text", *(c for c in docs.columns if c == "carried")).mapInArrow(pack, PACKED)


def merge_block(table: pa.Table, dtype: type = np.uint64,
                squeezed: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of a block, in the order of its rows; the rows' edges; their extra values."""
    if squeezed:
        parts = [np.cumsum(unsqueeze(x.as_py(), np.uint64), dtype=np.uint64) for x in table["entries"]]
        extra = [unsqueeze(x.as_py(), dtype) for x in table["extra"]]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)]), np.concatenate(extra)
    parts = [np.frombuffer(x.as_py() or b"", np.uint64) for x in table["entries"]]
    extra = [np.frombuffer(x.as_py() or b"", dtype) for x in table["extra"]]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)]), np.concatenate(extra)


def count_keys(keys: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
    """For each entry, how often its key occurs among all of them, or its summed weight."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else order
    size = np.diff(np.append(first, len(keys)))
    total = size if weight is None else np.add.reduceat(weight[order], first) if len(first) else size
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(total, size)
    return out
