"""Fingerprints of texts from their most improbable passages.

A window of bytes is as improbable as its entropy is rare in the corpus. Of every
neighbourhood of windows the rarest stands for it, so the same passage yields the
same features wherever it stands. Features go into a chain of Bloom filters, each
filled to a limit, so a fingerprint grows with its text. Two fingerprints are as
alike as the bits that their best-matching filters share, above what chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadpulse.llm.words import Powers, RangeHashes, mix, text_chunks
from roadpulse.session import ship_package

WINDOW = 16
#: A window is a feature if it is the rarest of so many neighbourhoods of WINDOW windows.
LEAST_VOTES = 6

#: A filter holds 2048 bits, of which each feature sets five.
FILTER_BITS = 2048
FILTER_BYTES = FILTER_BITS // 8
FEATURE_BITS = 5
FILTER_FEATURES = 160
#: Shared bits that chance explains, in standard deviations above its mean.
CHANCE = 3

#: A window's sum of n log n over the counts of its bytes, in whole steps: 0 where all
#: differ, LEVELS - 1 where all are equal. The entropy falls as the sum rises.
_SUMS = np.append(0, np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1)))
LEVELS = 257
STEPS = np.round(_SUMS * ((LEVELS - 1) * 256 / _SUMS[-1])).astype(np.int32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The level of every window of ``data``, by comparing bytes with their neighbours.

    When a window moves on by a byte, the sum changes by that byte's count inside
    the old window and the new byte's count inside the new one.
    """
    n = len(data) - WINDOW + 1
    ahead, behind = np.ones((2, len(data)), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        ahead[:-k] += same
        behind[k:] += same
    leaves = STEPS[ahead[:n - 1] - 1] - STEPS[ahead[:n - 1]]
    enters = STEPS[behind[WINDOW:]] - STEPS[behind[WINDOW:] - 1]
    first = STEPS[np.bincount(data[:WINDOW])].sum()
    return np.append(first, first + np.cumsum(leaves + enters)) + 128 >> 8


def window_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many windows of the texts have each level."""
    total = np.zeros(LEVELS, np.int64)
    for batch in batches:
        for _, _, data, offset in text_chunks(batch.column(0)):
            if len(data) >= WINDOW:
                total += np.bincount(entropy_levels(data)[inside_one_text(len(data), offset)], minlength=LEVELS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], names=["level", "windows"])


def inside_one_text(size: int, offset: np.ndarray) -> np.ndarray:
    """The windows that cross no border between texts, of all those that ``size`` bytes have."""
    inside = np.zeros(size + 1, np.int32)
    full = np.diff(offset) >= WINDOW
    np.add.at(inside, offset[:-1][full], 1)
    np.add.at(inside, offset[1:][full] - WINDOW + 1, -1)
    return np.cumsum(inside[:size - WINDOW + 1]).astype(bool)


def rarity(texts: DataFrame, column: str = "text") -> np.ndarray:
    """The rank of each entropy level by how many windows of all texts have it, rarest first.

    Windows with less than half of the possible entropy are mostly padding and
    repeated signs, which many texts share: they rank behind all others.
    """
    ship_package(texts.sparkSession)
    found = texts.select(column).mapInArrow(window_counts, "level bigint, windows bigint").groupBy("level").sum("windows")
    windows = np.zeros(LEVELS, np.int64)
    for level, count in found.collect():
        windows[level] = count
    level = np.arange(LEVELS)
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((level, windows, level >= LEVELS // 2))] = level
    return ranks


def features(data: np.ndarray, offset: np.ndarray, ranks: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """The features of several texts: the text that has each, and its hash, in order."""
    size = np.diff(offset)
    # a text shorter than a window is a feature itself
    short = np.flatnonzero((size > 0) & (size < WINDOW))
    start, end, text = offset[:-1][short], offset[1:][short], short
    if len(data) >= WINDOW:
        inside = inside_one_text(len(data), offset)
        rarest = np.where(inside, ranks[entropy_levels(data)], LEVELS) << 32 | np.arange(len(inside))
        # the windows across a border are as many as keep neighbourhoods within their text
        rarest = np.append(rarest, np.full(WINDOW - 1, LEVELS << 32))
        for step in (1 << np.arange(WINDOW.bit_length() - 1)).tolist():
            rarest = np.minimum(rarest[:-step], rarest[step:])
        voters = np.flatnonzero(inside)
        chosen = rarest[voters] & 0xFFFFFFFF
        run = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])) if len(chosen) else chosen
        votes = np.diff(np.append(run, len(chosen)))
        of = np.searchsorted(offset, chosen[run], "right") - 1
        # the first neighbourhood of a text always has its way
        keep = (votes >= LEAST_VOTES) | (voters[run] == offset[of])
        start, text = np.append(start, chosen[run][keep]), np.append(text, of[keep])
        end = np.append(end, chosen[run][keep] + WINDOW)
    hashes = RangeHashes(data, powers).of(start, end)
    # a feature counts once in a text
    order = np.lexsort((start, hashes, text))
    again = np.append(False, (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1]))
    first = np.sort(order[~again[:len(order)]])
    first = first[np.lexsort((start[first], text[first]))]
    return text[first], hashes[first]


def filters(text: np.ndarray, hashes: np.ndarray, texts: int) -> list[bytes]:
    """The chained Bloom filters of each text."""
    count = np.bincount(text, minlength=texts)
    chain = -(-count // FILTER_FEATURES)
    first_filter = np.append(0, np.cumsum(chain))
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    row = first_filter[text] + place // FILTER_FEATURES
    bits = np.zeros((first_filter[-1], FILTER_BITS), bool)
    spread = mix(hashes)
    for k in range(FEATURE_BITS):
        bits[row, (spread >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b].tobytes() for a, b in zip(first_filter, first_filter[1:])]


def add_fingerprints(texts: DataFrame, columns: dict[str, str], ranks: np.ndarray) -> DataFrame:
    """Add fingerprints of text columns; ``columns`` maps each to the name of its fingerprint.

    ``ranks`` comes from ``rarity``. A fingerprint is the base64 text of its filters.
    Whole texts count; equal texts have equal fingerprints, and an empty or null text
    an empty one. Rows stay as they are, in number and order.
    """
    ship_package(texts.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            added = []
            for column in columns:
                prints = []
                for row, to, data, offset in text_chunks(batch.column(batch.schema.get_field_index(column))):
                    prints += filters(*features(data, offset, ranks, powers), to - row)
                added.append(pa.array([base64.b64encode(p).decode() for p in prints], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *columns.values()])

    added = [StructField(name, StringType()) for name in columns.values()]
    return texts.mapInArrow(digest, StructType([*texts.schema.fields, *added]))


def shared_bits(a: str, b: str) -> float:
    """How much of the smaller fingerprint the other one has, from 0 to 1."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    sides = []
    for side in (a, b):
        lanes = np.frombuffer(base64.b64decode(side), np.uint64).reshape(-1, FILTER_BYTES // 8)
        own = np.bitwise_count(lanes).sum(1, dtype=np.int64)
        sides.append((own.sum(), side, lanes, own))
    (_, _, small, own), (_, _, large, other) = sorted(sides, key=lambda x: x[:2])
    found = 0.0
    for lanes, bits in zip(small, own):
        common = np.bitwise_count(lanes & large).sum(1, dtype=np.int64)
        chance = bits * other / FILTER_BITS
        spread = np.sqrt(chance * (1 - bits / FILTER_BITS) * (1 - other / FILTER_BITS))
        share = np.where(common > chance + CHANCE * spread, (common - chance) / (bits - chance), 0)
        found += bits * min(1.0, share.sum())
    return float(found / own.sum())


def likeness(a: str, b: str) -> Column:
    """The likeness of two columns of fingerprints, which may not be null."""
    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([shared_bits(x, y) for x, y in zip(left, right)], dtype=float)
    return compare(a, b)
