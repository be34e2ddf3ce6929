"""Score texts by how well a model of their corpus predicts every byte.

Prediction by partial matching: a trie of byte contexts, up to ``ORDER`` long, holds
what followed each context in the training documents. A byte is predicted from the
longest context known. If it never followed that one, the model pays for an escape,
which has half an occurrence of each different byte seen there, and tries the
context that is one byte shorter, where it leaves out all bytes that the longer one
had already ruled out. The sum of the logarithms is the text's code length.

Beside it stands the plain score of a smoothed word frequency model.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.incidence import TEXT_BITS, TEXT_MASK, count_blocks, count_keys, entries_of, merge_block, pack_blocks
from roadpulse.llm.words import HashIndex, Words, return_free_memory, text_chunks
from roadpulse.session import new_run_dir, ship_package

#: Bytes of context. A gram is a context and the byte after it, in one integer.
ORDER = 5
#: Stands before each text and ends it; no UTF-8 text has this byte.
EDGE = 0xFF
#: Grams that a task holds; a larger model is applied in parts.
MODEL_GRAMS = 3_000_000
#: Grams that a task gathers before it passes their counts on.
GATHERED = 1_500_000

PART = np.dtype([("text", "<u2"), ("log", "<f8"), ("known", "<i8")])


def grams_of(data: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all texts, ends included, and where each text's grams begin."""
    padded = np.insert(data, np.repeat(offset, ORDER)[:-ORDER], EDGE)
    padded = np.append(padded, np.full(ORDER + 1, EDGE, np.uint8))
    count = len(data) + (len(offset) - 1) * ORDER + 1
    grams = np.zeros(count, np.uint64)
    for k in range(ORDER + 1):
        grams = grams << np.uint64(8) | padded[k:k + count]
    # a text with n bytes has n + 1 grams; what lies between belongs to two texts
    begin = offset + np.arange(len(offset)) * ORDER
    own = np.zeros(count + 1, np.int64)
    own[begin[:-1]] += 1
    np.subtract.at(own, begin[:-1] + np.diff(offset) + 1, 1)
    return grams[np.cumsum(own[:-1]) > 0], offset + np.arange(len(offset))


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each gram occurs in all texts: columns ``gram``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def merged(grams, n):
            own, group = np.unique(grams, return_inverse=True)
            return own, np.bincount(group, n, len(own)).astype(np.int64)

        def batch_of(grams, n):
            return pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], names=["gram", "n"])

        for batch in batches:
            for _, _, data, offset in text_chunks(batch.column(0)):
                own, times = np.unique(grams_of(data, offset)[0], return_counts=True)
                grams, n = merged(np.append(grams, own), np.append(n, times))
                if len(grams) > GATHERED:
                    yield batch_of(grams, n)
                    grams, n = grams[:0], n[:0]
        yield batch_of(grams, n)

    return docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


class ContextTrie:
    """Log probabilities of the bytes after each context, from gram counts.

    ``lone`` holds how often each byte occurs at all: the counts of the empty
    context, which are the same for every part of a model. A part has the
    contexts that end with one of the bytes ``last``.
    """

    def __init__(self, grams: np.ndarray, n: np.ndarray, lone: np.ndarray, last: np.ndarray) -> None:
        self.last = np.zeros(256, bool)
        self.last[last] = True
        self.levels = []
        longer = None
        for order in range(ORDER, -1, -1):
            if order:
                mask = np.uint64((1 << (8 * (order + 1))) - 1)
                own, group = np.unique(grams & mask, return_inverse=True)
                count = np.bincount(group, n, len(own))
            else:
                own, count = np.flatnonzero(lone).astype(np.uint64), lone[lone > 0].astype(float)
            context = own >> np.uint64(8)
            head = np.flatnonzero(np.append(True, context[1:] != context[:-1]))[:len(own)]
            size = np.diff(np.append(head, len(own)))
            total = np.add.reduceat(count, head) if len(head) else count
            place = np.repeat(np.arange(len(head)), size)
            level = {
                "count": np.log10(count - 0.5).astype(np.float32),
                "all": np.log10(total).astype(np.float32),
                "escape": np.log10(size / (2 * total)).astype(np.float32),
                "grams": HashIndex(own, np.arange(len(own))), "place": place.astype(np.int32),
                "nodes": HashIndex(context[head], np.arange(len(head))) if order else None}
            if longer is not None:
                # what remains here once the bytes of a longer context are left out
                mask = np.uint64((1 << (8 * (order + 1))) - 1)
                at = np.searchsorted(own, longer["own"] & mask)
                parent = place[at[longer["head"]]]
                gone = np.add.reduceat(count[at], longer["head"]) if len(at) else np.zeros(0)
                rest, kinds = total[parent] - gone, size[parent] - longer["size"]
                with np.errstate(divide="ignore", invalid="ignore"):
                    longer["level"]["rest"] = np.log10(rest).astype(np.float32)
                    longer["level"]["rest_escape"] = np.where(
                        kinds > 0, np.log10(kinds / (2 * rest)), 0.0).astype(np.float32)
            self.levels.append(level)
            longer = {"own": own, "head": head, "size": size, "level": level}
        self.unseen = -np.log10(max(1, 257 - int((lone > 0).sum())))

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte; 0 where another part has it."""
        out = np.zeros(len(grams))
        at = np.arange(len(grams))
        if not self.last.all():
            at = np.flatnonzero(self.last[(grams >> np.uint64(8) & np.uint64(255)).astype(np.int64)])
        child = np.full(len(at), -1)
        above = None
        for order, level in zip(range(ORDER, -1, -1), self.levels):
            own = grams[at] & np.uint64((1 << (8 * (order + 1))) - 1)
            place, gram = level["grams"].find(own)
            node = child[place]
            total = level["all"][level["place"][gram]]
            if above is not None:
                total = np.where(node >= 0, above["rest"][node], total)
            out[at[place]] += level["count"][gram] - total
            left = np.ones(len(at), bool)
            left[place] = False
            at, own, child = at[left], own[left], child[left]
            if order:
                place, node = level["nodes"].find(own >> np.uint64(8))
            else:
                place, node = np.arange(len(at)), np.zeros(len(at), np.int64)
            if len(level["escape"]):
                cost = level["escape"][node]
                if above is not None:
                    cost = np.where(child[place] >= 0, above["rest_escape"][child[place]], cost)
                out[at[place]] += cost
                child = np.full(len(at), -1)
                child[place] = node
            above = level
        out[at] += self.unseen
        return out

    def text_scores(self, data: np.ndarray, offset: np.ndarray) -> np.ndarray:
        grams, first = grams_of(data, offset)
        return np.add.reduceat(self.score(grams), first[:-1]) if len(first) > 1 else np.zeros(0)


def model_parts(counts: DataFrame) -> list[np.ndarray]:
    """Bytes that end a context, in groups with at most ``MODEL_GRAMS`` grams if possible."""
    sizes = counts.groupBy(F.shiftright("gram", 8).bitwiseAND(255).alias("last")).count().collect()
    parts, room = [[]], MODEL_GRAMS
    for last, size in sorted((row["last"], row["count"]) for row in sizes):
        if size > room and parts[-1]:
            parts.append([])
            room = MODEL_GRAMS
        parts[-1].append(last)
        room -= size
    return [np.array(p, np.int64) for p in parts]


def load_part(counts: DataFrame, lone: np.ndarray, last: np.ndarray, whole: bool):
    """Broadcast the counts of one part of the model, as arrays."""
    own = counts.where(F.shiftright("gram", 8).bitwiseAND(255).isin([int(x) for x in last]))
    rows = own.toArrow()
    last = np.arange(256) if whole else last
    return counts.sparkSession.sparkContext.broadcast(
        (rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy(), lone, last))


def add_scores(docs: DataFrame, part) -> DataFrame:
    """Add one part's scores to the column ``carried``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ContextTrie(*part.value)
        return_free_memory()  # building it takes more than keeping it
        for batch in batches:
            scores = [trie.text_scores(data, offset) for _, _, data, offset in text_chunks(batch.column(1))]
            total = batch.column(2).to_numpy() + np.concatenate([np.zeros(0), *scores])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(total)],
                                             names=["id", "text", "carried"])
    return docs.mapInArrow(add, "id bigint, text string, carried double")


def is_held_out(ids: pa.Array, parts: int) -> np.ndarray:
    """Whether the crc32 of each id's text is divisible by ``parts``; null ids are not."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % parts == 0 for i in ids.to_pylist()], bool)


def weigh_words(table: pa.Table) -> pa.Table:
    """Of a block, each text's sum of log10(count + 0.1) over its words, and its known words."""
    if table["block"][0].as_py() < 0:
        return pa.table({"chunk": table["chunk"], "sums": pa.nulls(len(table), pa.binary()), "ids": table["ids"],
                         "facts": table["facts"], "n_words": np.zeros(len(table), np.int64),
                         "n_kinds": np.zeros(len(table), np.int64)})
    entries, edges, extra = merge_block(table, np.uint32)
    times, trained = (extra >> 1).astype(np.int64), (extra & 1).astype(np.int64)
    keys = entries >> TEXT_BITS
    count = count_keys(keys, times * trained)
    text = (entries & TEXT_MASK).astype(np.int64)
    sums = []
    for a, b in zip(edges, edges[1:]):
        own, group = np.unique(text[a:b], return_inverse=True)
        part = np.zeros(len(own), PART)
        part["text"] = own
        part["log"] = np.bincount(group, times[a:b] * np.log10(count[a:b] + 0.1), len(own))
        part["known"] = np.bincount(group, times[a:b] * (count[a:b] > 0), len(own))
        sums.append(part.tobytes())
    totals = np.zeros((2, len(sums)), np.int64)
    if len(sums):
        totals[:, 0] = (times * trained).sum(), len(np.unique(keys[count > 0]))
    return pa.table({"chunk": table["chunk"], "sums": pa.array(sums, pa.binary()),
                     "ids": pa.nulls(len(sums), pa.list_(pa.int64())), "facts": pa.nulls(len(sums), pa.binary()),
                     "n_words": totals[0], "n_kinds": totals[1]})


def sum_chunk(table: pa.Table) -> pa.Table:
    """Put together what the blocks found for a chunk's texts."""
    row = next(i for i, x in enumerate(table["ids"]) if x.is_valid)
    ids = table["ids"][row].values
    words, held_out, score = np.frombuffer(table["facts"][row].as_py(), np.float64).reshape(3, -1)
    parts = np.concatenate([np.frombuffer(x.as_py() or b"", PART) for x in table["sums"]])
    text = parts["text"].astype(np.int64)
    return pa.table({
        "id": ids, "held_out": held_out > 0, "n_words": words.astype(np.int64),
        "n_known": np.bincount(text, parts["known"], len(ids)).astype(np.int64),
        "log_sum": np.bincount(text, parts["log"], len(ids)), "score": score})


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                held_out_parts: int = 10) -> DataFrame:
    """One row per document row with its ``score`` and the word model's ``base_score``.

    Both are log10 probabilities of the whole text. Documents whose crc32 of the id
    is divisible by ``held_out_parts`` are scored but not learned from. A null
    text is empty: it has only its end.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    trained = docs.where(F.coalesce(F.crc32(F.col("id").cast("string")) % held_out_parts != 0, F.lit(True)))
    folder = new_run_dir(spark, "compression")
    count_grams(trained).write.parquet(folder)
    counts = spark.read.parquet(folder)
    lone = np.zeros(256, np.int64)
    for row in counts.groupBy(F.col("gram").bitwiseAND(255).alias("byte")).agg(F.sum("n").alias("n")).collect():
        lone[row["byte"]] = row["n"]
    parts = model_parts(counts)
    docs = docs.withColumn("carried", F.lit(0.0))
    # a task that holds a part of the model does nothing else, so that both fit its memory
    for last in parts:
        folder = new_run_dir(spark, "compression")
        add_scores(docs, load_part(counts, lone, last, len(parts) == 1)).write.parquet(folder)
        docs = spark.read.parquet(folder)

    def find(words: Words):
        return words.hash, words.text

    def finish(keys, texts, ids, carried):
        entries, times = np.unique(entries_of(keys, texts), return_counts=True)
        held_out = is_held_out(ids, held_out_parts)
        extra = times << 1 | ~held_out[(entries & TEXT_MASK).astype(np.int64)]
        facts = np.stack([np.bincount(texts, minlength=len(ids)), held_out, carried]).astype(np.float64)
        return entries, extra.astype(np.uint32), facts

    folder = new_run_dir(spark, "compression")
    pack_blocks(docs, count_blocks(docs, "text"), find, finish).groupBy("block").applyInArrow(
        weigh_words, "chunk bigint, sums binary, ids array<bigint>, facts binary, n_words bigint, n_kinds bigint"
    ).write.parquet(folder)
    sums = spark.read.parquet(folder)
    n_words, n_kinds = sums.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_kinds"), F.lit(0))).first()
    ends = trained.count()
    tokens, kinds = n_words + ends, n_kinds + (ends > 0)
    whole = F.log10(F.lit(tokens + 0.1 * (kinds + 1)))
    return sums.drop("n_words", "n_kinds").groupBy("chunk").applyInArrow(
        sum_chunk, "id bigint, held_out boolean, n_words bigint, n_known bigint, log_sum double, score double"
    ).select(
        F.col("id").alias(id_col), "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_sum") + F.log10(F.lit(ends + 0.1)) - (F.col("n_words") + 1) * whole).alias("base_score"), "score")
