"""Mine hard negatives: rows of another label that score close below an anchor's positives.

Vectors are stored as Parquet blocks along a Hilbert curve, each block of one label
with the least and largest value of every dimension, its zone map. Interval
arithmetic on a zone map bounds all scores that a block can have with an anchor, so
an anchor reads only blocks that can hold rows inside its score windows.

Anchors travel in packs of bounded size. Every pack meets the zone maps first, then
the vectors of the blocks it chose; a task reads one block after another and keeps
the best rows found so far, whose scores narrow the windows further. The result is
exact, however little the bounds exclude.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import new_run_dir, ship_package

#: Vectors become whole numbers of this many parts of one, so that scores are exact.
SCALE = 256
#: Rows of a block and anchors of a pack.
BLOCK_ROWS = 1024
PACK_ROWS = 8192
#: Tasks that share a pack's blocks, at most, and the blocks that make one worthwhile.
PARTS = 32
PART_BLOCKS = 16
#: Windows whose scores with a block are compared at once.
SLICE = 512

#: The curve runs through the first dimensions, in steps of the range of all values.
CURVE_DIMENSIONS = 8
CURVE_BITS = 7

NO_SCORE = np.iinfo(np.int64).min
ANY_SCORE = np.iinfo(np.int64).max
#: Whole numbers up to here are exact as doubles, whose products are much faster.
EXACT_DOUBLE = 1 << 53

BLOCKS = "block bigint, label int, ids binary, labels binary, vectors binary, low binary, high binary"
FOUND = "pack bigint, anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of points with whole coordinates below ``2 ** bits``."""
    axes = [points[:, k].copy() for k in range(points.shape[1])]
    for step in (1 << np.arange(bits - 1, 0, -1)).tolist():
        for axis in axes:
            # within the half that the bit names, the curve is mirrored or its axes swap
            flip = (axis & step) != 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & (step - 1))
            axes[0] ^= np.where(flip, step - 1, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros_like(axes[0])
    for step in (1 << np.arange(bits - 1, 0, -1)).tolist():
        turn ^= np.where(axes[-1] & step, step - 1, 0)
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit) & 1
    return key


def whole_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows with a label and a complete, finite vector, whose components become whole numbers."""
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("int").alias("label"),
        F.transform("embedding", lambda x: x.cast("double")).alias("vector"), is_anchor.alias("is_anchor"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(whole & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * SCALE)))


def with_curve(rows: DataFrame, reach: int) -> DataFrame:
    """Add ``curve``, the position of each vector, whose components lie within ``reach`` of 0."""
    @F.pandas_udf("bigint")
    def curve(vectors):
        points = np.zeros((len(vectors), CURVE_DIMENSIONS), np.int64)
        for k, vector in enumerate(vectors):
            points[k, :min(len(vector), CURVE_DIMENSIONS)] = vector[:CURVE_DIMENSIONS]
        step = (2 * reach + 1) / (1 << CURVE_BITS)
        return pd.Series(hilbert_keys(((points + reach) / step).astype(np.int64), CURVE_BITS))
    return rows.withColumn("curve", curve("vector"))


def pack_vectors(rows_each: int, by_label: bool) -> Callable:
    """Pack sorted rows into blocks of equal width, and of one label if wanted."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, labels, vectors = (batch.column(k) for k in range(3))
            ids, labels = ids.to_numpy(), labels.to_numpy()
            width = vectors.value_lengths().to_numpy()
            values = vectors.flatten().to_numpy()
            starts = np.append(0, np.cumsum(width))
            change = width[1:] != width[:-1]
            if by_label:
                change |= labels[1:] != labels[:-1]
            edges = [0, *(np.flatnonzero(change) + 1).tolist(), len(ids)]
            out = []
            for first, end in zip(edges, edges[1:]):
                for a in range(first, end, rows_each):
                    b = min(a + rows_each, end)
                    block = values[starts[a]:starts[b]].reshape(b - a, -1) if width[a] else np.zeros((b - a, 0), np.int64)
                    out.append({"block": number, "label": int(labels[a]), "ids": ids[a:b].tobytes(),
                                "labels": labels[a:b].astype(np.int64).tobytes(),
                                "vectors": block.tobytes(), "low": block.min(0).tobytes(),
                                "high": block.max(0).tobytes()})
                    number += 1
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("block", pa.int64()), ("label", pa.int32()),
                    *((name, pa.binary()) for name in ("ids", "labels", "vectors", "low", "high"))]))
    return pack


def numbers(value: bytes) -> np.ndarray:
    return np.frombuffer(value, np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    most = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if most[0] * most[1] * max(a.shape[1], 1) < EXACT_DOUBLE:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


class Pack:
    """Some anchors with their windows, and the best rows found for each window.

    A pack without positives looks for them: rows of the anchor's label, whatever
    their score. With positives, it looks for rows of other labels whose score is a
    share between ``low`` and ``high`` per cent of the positive's.
    """

    def __init__(self, row: dict, best: int, low: int, high: int) -> None:
        self.number, self.best = row["pack"], best
        self.ids, self.labels = numbers(row["ids"]), numbers(row["labels"])
        self.vectors = numbers(row["vectors"]).reshape(len(self.ids), -1)
        self.above, self.below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        self.same_label = row["positives"] is None
        if self.same_label:
            self.owner = np.arange(len(self.ids))
            self.positive = self.score = np.zeros(len(self.ids), np.int64)
            self.least, self.most = np.full(len(self.ids), NO_SCORE), np.full(len(self.ids), ANY_SCORE)
        else:
            anchor, self.positive, self.score = (
                np.array(x, np.int64) for x in zip(*(p.values() for p in row["positives"])))
            order = np.argsort(self.ids)
            self.owner = order[np.searchsorted(self.ids[order], anchor)]
            self.least, self.most = -(-low * self.score // 100), high * self.score // 100
        self.found = np.zeros((3, 0), np.int64)

    def reading(self, label: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The windows that a block with this label and zone map can have rows for."""
        if len(low) != self.vectors.shape[1]:
            return np.zeros(0, np.int64)
        most = products(self.above, high[None])[:, 0] + products(self.below, low[None])[:, 0]
        least = products(self.above, low[None])[:, 0] + products(self.below, high[None])[:, 0]
        fits = (self.labels == label) == self.same_label
        own = self.owner
        return np.flatnonzero(fits[own] & (most[own] >= self.least) & (least[own] <= self.most))

    def read(self, row: dict) -> None:
        """Score a block's rows and keep the best of each window."""
        chosen = self.reading(row["label"], numbers(row["low"]), numbers(row["high"]))
        ids = numbers(row["ids"])
        vectors = numbers(row["vectors"]).reshape(len(ids), -1)
        for a in range(0, len(chosen), SLICE):
            some = chosen[a:a + SLICE]
            anchors, own = np.unique(self.owner[some], return_inverse=True)
            scores = products(self.vectors[anchors], vectors)[own]
            inside = (scores >= self.least[some, None]) & (scores <= self.most[some, None])
            inside &= ids != self.ids[self.owner[some], None]
            window, at = np.nonzero(inside)
            self.keep(np.stack([some[window], scores[window, at], ids[at]]))

    def keep(self, more: np.ndarray) -> None:
        """Merge found rows (window, score, id); those of a full window narrow it."""
        if not more.shape[1]:
            return
        touched = np.zeros(len(self.owner), bool)
        touched[more[0]] = True
        old = touched[self.found[0]]
        rows = np.concatenate([self.found[:, old], more], axis=1)
        rows = rows[:, np.lexsort((rows[2], ~rows[1], rows[0]))]
        first = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        rank = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.append(first, rows.shape[1])))
        last = rank == self.best - 1
        self.least[rows[0, last]] = rows[1, last]
        self.found = np.concatenate([self.found[:, ~old], rows[:, rank < self.best]], axis=1)

    def result(self) -> pa.RecordBatch:
        window, score, ids = self.found
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.full(len(ids), self.number), self.ids[self.owner[window]],
                                   self.positive[window], self.score[window], ids, score)],
            names=[column.split()[0] for column in FOUND.split(", ")])


def packs_with_blocks(packs: DataFrame, blocks: DataFrame, parts: int) -> DataFrame:
    """Every pack followed by the blocks that name it, which are shared out to ``parts`` tasks."""
    fields = ["label", "ids", "labels", "vectors", "low", "high"]
    no_vectors = [c for c in fields if c not in blocks.columns]
    leads = packs.select("pack", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                         F.lit(None).cast("bigint").alias("block"), *fields, "positives")
    rest = blocks.select("pack", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part"), "block",
                         *(F.lit(None).cast("binary").alias(c) if c in no_vectors else c for c in fields),
                         F.lit(None).cast(packs.schema["positives"].dataType).alias("positives"))
    return leads.unionByName(rest).repartition("pack", "part").sortWithinPartitions(
        "pack", "part", F.asc_nulls_first("block"))


def choose_blocks(make_pack: Callable) -> Callable:
    """For packs followed by zone maps: which blocks each pack's windows must read."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = None
        for batch in batches:
            chosen = []
            for row in batch.to_pylist():
                if row["block"] is None:
                    pack = make_pack(row)
                elif len(pack.reading(row["label"], numbers(row["low"]), numbers(row["high"]))):
                    chosen.append((row["pack"], row["block"]))
            if chosen:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*chosen)],
                                                 names=["pack", "block"])
    return choose


def read_blocks(make_pack: Callable) -> Callable:
    """For packs followed by blocks: the best rows of each window."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = None
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["block"] is not None:
                    pack.read(row)
                    continue
                if pack is not None:
                    yield pack.result()
                pack = make_pack(row)
        if pack is not None:
            yield pack.result()
    return read


def best_rows(packs: DataFrame, blocks: DataFrame, best: int, low: int, high: int) -> DataFrame:
    """The ``best`` rows inside each window of the packs, by score, then id, with their ``rank``.

    Both are stored tables. Every pack meets all zone maps, a hundredth of the
    vectors or less, but only the vectors of blocks that it chose.
    """
    spark = blocks.sparkSession
    make_pack = lambda row: Pack(row, best, low, high)
    parts = max(1, min(PARTS, blocks.count() // PART_BLOCKS))
    # one number for some thousand anchors
    numbers_of_packs = F.array(*(F.lit(row.pack) for row in packs.select("pack").collect()))
    zones = blocks.select(F.explode(numbers_of_packs).alias("pack"), "block", "label", "low", "high")
    folder = new_run_dir(spark, "chosen-blocks")
    packs_with_blocks(packs, zones, parts).mapInArrow(
        choose_blocks(make_pack), "pack bigint, block bigint").write.parquet(folder)
    found = packs_with_blocks(packs, spark.read.parquet(folder).join(blocks, "block"), parts).mapInArrow(
        read_blocks(make_pack), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def stored(frame: DataFrame, name: str) -> DataFrame:
    folder = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives of every anchor; ``vectors`` has vec_id, embedding and label.

    A row's score is its inner product with the anchor, over whole numbers
    ``floor(256 * x)``. An anchor's positives are the other rows of its label that
    score highest. The negatives of a positive are the highest rows of other labels
    from ``low`` to ``high`` per cent of its score; equal scores are ordered by id.

    Rows without an id or label, without a vector or with a component that is null or
    not finite take no part; vectors of different length have no score. A positive
    whose window is empty has no rows. Ids are taken to be unique. No anchors or no
    rows give none; further columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = whole_vectors(vectors, is_anchor)
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(
        F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))).alias("reach")).first()
    rows = with_curve(rows, size.reach or 0)

    def packed(some: DataFrame, count: int, each: int, by_label: bool) -> DataFrame:
        order = [F.size("vector"), *["label"] * by_label, "curve", "vec_id"]
        dealt = some.repartitionByRange(1 + count // PACK_ROWS, *order).sortWithinPartitions(*order)
        return stored(dealt.select("vec_id", "label", "vector").mapInArrow(
            pack_vectors(each, by_label), BLOCKS), "vector-blocks")

    blocks = packed(rows, size.rows, BLOCK_ROWS, True)
    packs = packed(rows.where("is_anchor"), size.anchors, PACK_ROWS, False).withColumnRenamed("block", "pack")
    pair = "array<struct<anchor_id: bigint, vec_id: bigint, score: bigint>>"
    near = best_rows(packs.withColumn("positives", F.lit(None).cast(pair)), blocks, positives, low, high)
    # at most ``positives`` for each of a pack's anchors
    near = near.groupBy("pack").agg(F.collect_list(F.struct("anchor_id", "vec_id", "score")).alias("positives"))
    packs = stored(packs.join(near, "pack"), "anchor-packs")
    found = best_rows(packs, blocks, negatives, low, high)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
