"""Sampled subword segmentations that repeat and decode without loss.

All pieces of a SentencePiece vocabulary that match a text form a lattice.
Forward filtering sums the probabilities of all ways to reach each position;
backward sampling then draws one segmentation from the end, so segmentations
come up in proportion to their probability. The draws depend only on the row's
key and the position, hence a rerun gives the same pieces.

No piece of the vocabulary continues over the start of a word, so the lattice of
a text is a chain of word lattices, and equal words are filtered once. Characters
without a piece become byte pieces, which makes every text decodable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.words import SPREAD, HashIndex, Powers, RangeHashes, mix, text_chunks
from roadpulse.session import ship_package

SPACE = "▁"
_CHAR_BYTES = np.ones(256, np.int64)
_CHAR_BYTES[0xC0:0xE0], _CHAR_BYTES[0xE0:0xF0], _CHAR_BYTES[0xF0:] = 2, 3, 4
_BY_BYTES, _NONE = -1, -2


class PieceLattice:
    """Samples segmentations into the pieces of a model file.

    The lattices of words seen so far are kept: for each position of a word
    (a node), the pieces that end there with their width and cumulated share.
    """

    #: Kept pieces; with more, the lattice starts anew.
    CAPACITY = 3_000_000

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i)
                                        or model.is_unknown(i) or model.is_unused(i))]
        if any(b" " in names[i].lstrip(b" ") for i in plain):
            raise ValueError("a piece continues into the next word")
        self.byte_id = np.zeros(256, np.int64)
        for i in ids:
            if model.is_byte(i):
                value = int(names[i][3:5], 16)
                self.byte_id[value], names[i] = i, bytes([value])
        self.length = np.array([len(x) for x in names])
        self.begin = np.concatenate([[0], np.cumsum(self.length)])
        self.bytes = np.frombuffer(b"".join(names), np.uint8)
        self.powers = Powers()
        hashes = RangeHashes(self.bytes, self.powers).raw(self.begin[:-1], self.begin[1:])
        self.table = HashIndex(hashes[plain], np.array(plain))
        self.longest = max(len(names[i].decode()) for i in plain)
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.round(scores)).all():
            # merge ranks instead of probabilities: frequencies fall with the rank
            scores = -np.log(100 - scores)
            scores -= np.log(np.exp(scores[plain]).sum())
        self.score = scores
        self.byte_score = float(scores[plain].min())
        self.forget()

    def forget(self) -> None:
        self.known, self.base = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.head = np.zeros(0, np.int32)
        self.share, self.width = np.zeros(0, np.uint32), np.zeros(0, np.int16)
        self.piece = np.zeros(0, np.int32)

    def edges(self, data: np.ndarray, hashes: RangeHashes, start: np.ndarray, end: np.ndarray, base: np.ndarray):
        """All pieces within the given ranges: target node, width in bytes, id, score."""
        size = end - start
        at = np.arange(int(size.sum())) + np.repeat(start - (np.cumsum(size) - size), size)
        node, stop = at + np.repeat(base - start, size), np.repeat(end, size)
        first = (data[at] & 0xC0) != 0x80
        at, node, stop = at[first], node[first], stop[first]
        to = at + _CHAR_BYTES[data[at]]
        found = []
        for chars in range(1, self.longest + 1):
            place, piece = self.table.find(hashes.raw(at, to))
            width = to - at
            found.append((node[place] + width[place], width[place], piece, self.score[piece]))
            if chars == 1:
                without = np.ones(len(at), bool)
                without[place] = False
                width = width[without]
                found.append((node[without] + width, width, np.full(len(width), _BY_BYTES),
                              width * self.byte_score))
            more = np.flatnonzero(to < stop)
            node, at, to, stop = node[more], at[more], to[more], stop[more]
            if not len(at):
                break
            to += _CHAR_BYTES[data[to]]
        return [np.concatenate(x) for x in zip(*found)]

    def learn(self, data: np.ndarray, hashes: RangeHashes, start: np.ndarray, end: np.ndarray,
              words: np.ndarray) -> None:
        """Filter forward over the lattices of new words and keep the result."""
        size = end - start
        base = np.cumsum(size + 1) - (size + 1)
        nodes = int(size.sum() + len(size))
        level = np.arange(nodes) - np.repeat(base, size + 1)
        target, width, piece, score = self.edges(data, hashes, start, end, base)

        # all words' positions of one level at a time; long pieces, mostly the likely ones, first
        order = np.argsort((level[target] * nodes + target) * 64 - width)
        target, width, piece, score = target[order], width[order], piece[order], score[order]
        heads = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        ends = np.append(heads[1:], len(target))
        total = np.zeros(nodes)
        steps = np.flatnonzero(np.append(True, np.diff(level[target[heads]]) > 0))
        for a, b in zip(steps, np.append(steps[1:], len(heads))):
            low, high = heads[a], ends[b - 1]
            total[target[heads[a:b]]] = np.logaddexp.reduceat(
                total[target[low:high] - width[low:high]] + score[low:high], heads[a:b] - low)

        # shares are added up per position, so that they do not depend on other words
        share = np.exp(total[target - width] + score - total[target])
        at, last = heads + 1, ends
        while len(at := at[inside := at < last]):
            last = last[inside]
            share[at] += share[at - 1]
            at = at + 1
        share = np.minimum(share * 2.0 ** 32, 2.0 ** 32 - 2).astype(np.uint32)
        share[ends - 1] = 2 ** 32 - 1

        head = np.zeros(nodes, np.int32)
        head[target[heads]] = heads + len(self.piece)
        order = np.argsort(known := np.append(self.known, words))
        self.known = known[order]
        self.base = np.append(self.base, base + len(self.head))[order]
        self.head = np.append(self.head, head)
        self.share = np.append(self.share, share)
        self.width = np.append(self.width, width.astype(np.int16))
        self.piece = np.append(self.piece, piece.astype(np.int32))

    def sample(self, data: np.ndarray, offset: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in ``data``, and where each text's pieces begin.

        Every text starts with a space that it does not have itself.
        """
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offset[:-1]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        hashes = RangeHashes(data, self.powers)
        words, first, word = np.unique(hashes.of(start, end), return_index=True, return_inverse=True)
        if len(self.piece) > self.CAPACITY:
            self.forget()
        new = np.ones(len(words), bool)
        if len(self.known):
            near = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
            new = self.known[near] != words
        if new.any():
            self.learn(data, hashes, start[first[new]], end[first[new]], words[new])

        # sample backward, one piece of every word at a time
        text = np.searchsorted(offset, start, "right") - 1
        seed = seeds[text] - offset[text].astype(np.uint64) * SPREAD
        node, at = self.base[np.searchsorted(self.known, words)][word] + (end - start), end
        out = np.full(len(data), _NONE, np.int32)
        while len(node):
            draw = (mix(seed + at.astype(np.uint64) * SPREAD) >> np.uint64(32)).astype(np.uint32)
            edge = self.head[node]
            miss = np.flatnonzero(self.share[edge] < draw)
            while len(miss):
                edge[miss] += 1
                miss = miss[self.share[edge[miss]] < draw[miss]]
            width = self.width[edge]
            at = at - width
            out[at] = self.piece[edge]
            left = np.flatnonzero(at > start)
            node, at, seed, start = node[left] - width[left], at[left], seed[left], start[left]

        by_bytes = np.flatnonzero(out == _BY_BYTES)
        width = _CHAR_BYTES[data[by_bytes]]
        for k in range(4):
            here = by_bytes[width > k] + k
            out[here] = self.byte_id[data[here]]
        used = out != _NONE
        return out[used], np.concatenate([[0], np.cumsum(used)])[offset]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the pieces stand for, one after the other."""
        size = self.length[ids]
        shift = self.begin[ids] - (np.cumsum(size) - size)
        return self.bytes[np.arange(int(size.sum())) + np.repeat(shift, size)]


def with_leading_space(data: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each, as the vocabulary expects words."""
    return np.insert(data, offset[:-1], 0x20), offset + np.arange(len(offset))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     seed: int = 0) -> DataFrame:
    """Sampled pieces of every whole text: id, ``pieces``, ``lossless``.

    ``lossless`` says that the pieces, decoded, gave the text's bytes back. An
    empty text has the piece of the leading space; a null text has null pieces.
    Rows with equal ids and texts get equal pieces.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model_file)
        for batch in batches:
            ids, keys, texts = batch.columns
            keys = keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for row, to, data, offset in text_chunks(texts):
                data, offset = with_leading_space(data, offset)
                pieces, first = lattice.sample(data, offset, keys[row:to])
                decoded = lattice.decode(pieces)
                sizes = np.concatenate([[0], np.cumsum(lattice.length[pieces])])[first]
                same = [bool((sizes[i + 1] - sizes[i] == offset[i + 1] - offset[i])
                             and (decoded[sizes[i]:sizes[i + 1]] == data[offset[i]:offset[i + 1]]).all())
                        for i in range(to - row)]
                null = texts[row:to].is_null()
                yield pa.RecordBatch.from_arrays(
                    [ids[row:to], pa.ListArray.from_arrays(first.astype(np.int32), pieces, mask=null),
                     pa.array(same)], names=[id_col, "pieces", "lossless"])

    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.xxhash64(F.col(id_col), F.lit(seed)), text_col).mapInArrow(
        encode, f"{id_col} {kind}, pieces array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """The texts that ``pieces`` stand for: id and ``text``; null pieces give null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model_file)
        for batch in batches:
            texts = [None if x.as_py() is None else
                     lattice.decode(np.array(x.as_py(), np.int64)).tobytes()[1:].decode()
                     for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=[id_col, "text"])

    ship_package(encoded.sparkSession)
    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "pieces").mapInArrow(decode, f"{id_col} {kind}, text string")
