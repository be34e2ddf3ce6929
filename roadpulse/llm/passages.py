"""Find passages that documents share, even with small changes.

Seeds are runs of words of three lengths; of some neighbouring runs the one with the
smallest hash is taken, so equal passages have equal seeds. Each seed is joined
to the first and to the latest earlier document that has it, without listing pairs
of a group. Short seeds find passages with changes. Parts of a passage may also be in
other documents, so that its short seeds lead there. Long seeds, almost as long as the
shortest passage, are also told apart by the passages around them, so that one of them leads
to a document that has the whole stretch. The matches between two documents
are chained where they keep their order: a Fenwick tree holds the best chain up
to each position of the earlier document, and gaps cost by their length. Last, the
words of both documents are aligned along each chain, which settles where the
passage begins and ends and how much of it agrees.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.incidence import (
    TEXT_BITS, TEXT_MASK, count_blocks, entries_of, merge_block, pack_blocks, squeeze, unsqueeze)
from roadpulse.llm.words import Words, word_batches
from roadpulse.session import new_run_dir, ship_package

SEED_WORDS = 5
#: Of so many neighbouring runs, one is a seed: for short, middle and long seeds.
WINDOWS = (2, 8, 5)
#: There are about as many seeds as words, so blocks share less text by this factor.
SMALLER_BLOCKS = 4
#: Low bits of a key that tell the length of its seed.
KIND_MASK = np.uint64(3)
#: Matches on one diagonal are one run if no more words than these are between them.
RUN_GAP = 11
#: Words beyond a chain's ends that may belong to the passage.
MARGIN = 48
#: Cost of a word that a chain skips.
GAP_COST = 0.1
#: Costs of a word that differs beyond a chain's ends; the first that gives a passage counts.
#: The last, lowest one reaches farthest.
CHANGE_COSTS = (3, 4, 1, 0.45)

#: Where a seed is, and for a long one a byte for each shortest passage that has it; 0: the text ends there.
PLACE = np.dtype([("at", "<u4"), ("around", "u1", (WINDOWS[-1],))])
MATCH = np.dtype([("text", "<u2"), ("at", "<u4"), ("size", "<u2"), ("other", "<i8"), ("other_at", "<u4")])
MATCHES = "chunk bigint, matches binary, ids array<bigint>"
CHAINS = "id bigint, other bigint, first bigint, last bigint, other_first bigint, other_last bigint, runs binary"
PASSAGES = ("id bigint, start bigint, end bigint, source bigint, source_start bigint, "
            "source_end bigint, n_equal bigint")


def seed_sizes(least_words: int) -> list[int]:
    """Words of short, middle and long seeds.

    A passage of ``least_words`` holds a whole window of each, so it has such a seed.
    """
    long = max(SEED_WORDS, least_words + 1 - WINDOWS[2])
    return [SEED_WORDS, max(SEED_WORDS, long * 2 // 5), long]


def choose_seeds(words: Words, size: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, texts, and positions in the text, of the runs with locally smallest hash."""
    at, keys = words.windows(size)
    text = words.text[at]
    few = np.bincount(text, minlength=len(words.first)) < window
    chosen = few[text]
    if len(keys) >= window:
        least = np.lib.stride_tricks.sliding_window_view(keys, window).argmin(axis=1)
        inside = text[:len(least)] == text[window - 1:]
        chosen[(least + np.arange(len(least)))[inside]] = True
    at, keys, text = at[chosen], keys[chosen], text[chosen]
    return keys, text, at - words.first[text]


def passages_around(words: Words, text: np.ndarray, at: np.ndarray, size: int, least_words: int) -> np.ndarray:
    """A byte of the hash of each run of ``least_words`` words that has the long seed."""
    start, keys = words.windows(least_words)
    code = np.zeros(len(words.hash), np.uint8)
    code[start] = 1 + keys % np.uint64(255)
    around = np.zeros((len(at), WINDOWS[-1]), np.uint8)
    for before in range(least_words - size + 1):
        inside = at >= before
        around[inside, before] = code[(words.first[text] + at - before)[inside]]
    return around


def find_seeds(least_words: int):
    """Find the seeds of all lengths; a key tells which length it has."""
    def find(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = []
        for kind, (size, window) in enumerate(zip(seed_sizes(least_words), WINDOWS)):
            keys, text, at = choose_seeds(words, size, window)
            place = np.zeros(len(at), PLACE)
            place["at"] = at
            if kind == len(WINDOWS) - 1:
                place["around"] = passages_around(words, text, at, size, least_words)
            found.append((keys & ~(KIND_MASK << TEXT_BITS) | np.uint64(kind) << TEXT_BITS, text, place))
        return tuple(map(np.concatenate, zip(*found)))
    return find


def sort_seeds(keys: np.ndarray, texts: np.ndarray, at: np.ndarray, ids: pa.Array):
    """A chunk's entries with all positions of each seed in its text, in order."""
    entries = entries_of(keys, texts)
    order = np.argsort(entries, kind="stable")
    return entries[order], at[order], np.zeros(0)


def match_block(sizes: list[int]):
    """Match the seeds of a block, which have one of the ``sizes``."""
    return lambda table: match_seeds(table, np.array(sizes))


def whole_holders(key: np.ndarray, group: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join long seeds to the first and the latest earlier text with the same passage around them.

    Seeds are sorted by key, then by ``group``, their text's number. Each shortest
    passage that has the seed counts. Returns pairs of a seed and one of an earlier text.
    """
    pairs = [np.zeros((0, 2), np.int64)]
    for passage in around.T:
        own = np.flatnonzero(passage)
        code = key[own] << 8 | passage[own]
        order = np.argsort(code, kind="stable")
        own, code = own[order], code[order]
        new = np.append(True, code[1:] != code[:-1])[:len(code)]
        new_text = new | np.append(True, group[own][1:] != group[own][:-1])[:len(code)]
        number = np.arange(len(own))
        first = np.maximum.accumulate(np.where(new, number, 0))
        text = np.maximum.accumulate(np.where(new_text, number, 0))
        later = text > first
        pairs += [np.stack([own[later], own[source[later]]], axis=1) for source in (first, text - 1)]
    own, source = np.unique(np.concatenate(pairs), axis=0).T
    return own, source


def match_seeds(table: pa.Table, sizes: np.ndarray) -> pa.Table:
    """Join each seed of a block to the first and the latest earlier text that has it.

    A text may have a seed several times. Each place is joined to the first one in the
    earlier text and to the one that it meets when both texts' places are counted off,
    again from the first if the earlier text has fewer. So every copy of a passage is
    found. Places that overlap, as in a run of one word, are only counted off, which
    keeps the run on few diagonals.

    These places may have less than a passage around a long seed. So it is also joined to
    texts with the same passage around it.
    """
    if table["block"][0].as_py() < 0:
        return pa.table({"chunk": table["chunk"], "matches": pa.nulls(len(table), pa.binary()),
                         "ids": table["ids"]})
    table = table.sort_by("chunk")
    entries, edges, at = merge_block(table, PLACE, squeezed=True)
    at, around = at["at"], at["around"]
    chunks = table["chunk"].to_numpy()
    row = np.repeat(np.arange(len(chunks)), np.diff(edges))
    uid = (chunks[row] << 16) + (entries & TEXT_MASK).astype(np.int64)
    order = np.argsort(entries >> TEXT_BITS, kind="stable")
    key, holder = (entries >> TEXT_BITS)[order], uid[order]
    place = np.arange(len(key))
    new_key = np.append(True, key[1:] != key[:-1])[:len(key)]
    new_text = new_key | np.append(True, holder[1:] != holder[:-1])[:len(key)]
    head = np.flatnonzero(new_text)  # of each text's places of a key
    size = np.diff(np.append(head, len(key)))
    group = np.cumsum(new_text) - 1
    first = np.maximum.accumulate(np.where(new_key[head], np.arange(len(head)), 0))[group]
    nth = place - head[group]
    later, again = group > first, group > first + 1
    own = np.concatenate([place[later], place[again]])
    source = np.concatenate([first[later], group[again] - 1])
    met = nth[own] % size[source]
    kind = (key & KIND_MASK).astype(np.int64)
    length = sizes[kind]
    where = at[order].astype(np.int64)
    overlaps = ~new_text & (where - np.append(0, where[:-1])[:len(where)] < length)
    apart = (met == 0) | ~overlaps[own]
    own, other = np.append(own[apart], own[met > 0]), np.append(head[source][apart], (head[source] + met)[met > 0])
    number = np.cumsum(new_key) - 1
    long = np.flatnonzero((kind == len(sizes) - 1) & (np.bincount(number)[number] > 2)) if len(key) else order
    number, beside = number[long], around[order[long]]
    alike = overlaps[long] & (beside == np.roll(beside, 1, axis=0)).all(axis=1)
    long, number, beside = long[~alike], number[~alike], beside[~alike]
    more, whole = (long[x] for x in whole_holders(number, group[long], beside))
    # the first places in the first and in the latest earlier text are joined already
    fresh = (whole != head[first[more]]) & (whole != head[group[more] - 1])
    own, other = np.append(own, more[fresh]), np.append(other, whole[fresh])
    own, other = order[own], order[other]
    matches = np.empty(len(own), MATCH)
    matches["text"], matches["at"] = entries[own] & TEXT_MASK, at[own]
    matches["size"] = sizes[(entries[own] >> TEXT_BITS & KIND_MASK).astype(np.int64)]
    matches["other"], matches["other_at"] = uid[other], at[other]
    sort = np.argsort(row[own], kind="stable")
    cuts = np.searchsorted(row[own][sort], np.arange(len(chunks) + 1))
    matches = matches[sort]
    return pa.table({"chunk": chunks, "matches": pa.array(
        [squeeze(matches[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "ids": pa.nulls(len(chunks), pa.list_(pa.int64()))})


def chain(start: list[int], end: list[int], other: list[int], gap_cost: float = GAP_COST) -> list[list[int]]:
    """Group runs of matches into chains that rise in both texts, best first.

    Runs are sorted by ``start``; a run covers words ``start`` to ``end`` here and
    as many from ``other`` there. A chain scores the words of its runs less the
    cost of the words between them. Each run is in one chain.
    """
    ranks = {y: i + 1 for i, y in enumerate(sorted(set(other)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    score, before = [], []
    for i, (a, b, y) in enumerate(zip(start, end, other)):
        best, k = (0.0, -1), ranks[y] - 1
        while k:
            best, k = max(best, tree[k]), k & (k - 1)
        gain = best[0] - gap_cost * (a + y)
        linked = best[1] >= 0 and gain > 0
        score.append(b - a + (gain if linked else 0))
        before.append(best[1] if linked else -1)
        value, k = (score[i] + gap_cost * (b + y + b - a), i), ranks[y]
        while k < len(tree):
            tree[k], k = max(tree[k], value), k + (k & -k)
    chains, used = [], set()
    for i in sorted(range(len(score)), key=score.__getitem__, reverse=True):
        found = []
        while i >= 0 and i not in used:
            used.add(i)
            found.append(i)
            i = before[i]
        if found:
            chains.append(found[::-1])
    return chains


def untangle(found: list[int], end: list[int]) -> list[list[int]]:
    """Take runs that end within an earlier run of their chain out of it, as chains of their own."""
    kept, within = [], []
    for i in found:
        (within if kept and end[i] <= end[kept[-1]] else kept).append(i)
    return [kept, *([i] for i in within)]


def chain_chunk(least_words: int):
    """Chain the matches of a chunk's texts with each other text."""
    def build(table: pa.Table) -> pa.Table:
        ids = next(x for x in table["ids"] if x.is_valid).as_py()
        m = np.concatenate([unsqueeze(x.as_py(), MATCH) for x in table["matches"]])
        text, at = m["text"].astype(np.int64), m["at"].astype(np.int64)
        stop = at + m["size"]
        other, y = m["other"], m["other_at"].astype(np.int64)
        order = np.lexsort((at, at - y, other, text))
        text, at, stop, other, y = (x[order] for x in (text, at, stop, other, y))
        # matches on one diagonal, with small gaps, are one run
        new = np.ones(len(m), bool)
        new[1:] = ((text[1:] != text[:-1]) | (other[1:] != other[:-1])
                   | (at[1:] - y[1:] != at[:-1] - y[:-1]))
        # how far the matches of a diagonal reach, up to each of them
        diagonal = np.cumsum(new) << 40
        reached = np.maximum.accumulate(diagonal + stop) - diagonal
        new[1:] |= at[1:] - reached[:-1] > RUN_GAP
        head = np.flatnonzero(new)
        end = np.maximum.reduceat(stop, head) if len(head) else head
        text, other, start, y = text[head], other[head], at[head], y[head]
        order = np.lexsort((y, start, other, text))
        text, other, start, end, y = (x[order] for x in (text, other, start, end, y))
        edge = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (other[1:] != other[:-1]))) if len(text) else order
        stop = np.append(edge[1:], len(text))[:len(edge)]
        # one short seed alone is a common phrase; of all others, the alignment decides
        covered = np.add.reduceat(end - start, edge) if len(edge) else edge
        enough = covered > SEED_WORDS
        rows = []
        for a, b in zip(edge[enough], stop[enough]):
            s, e, o = start[a:b].tolist(), end[a:b].tolist(), y[a:b].tolist()
            for found in [x for c in chain(s, e, o) for x in untangle(c, e)] if b - a > 1 else [[0]]:
                i = found[0]
                last, other_last = e[found[-1]], max(o[k] + e[k] - s[k] for k in found)
                if sum(e[k] - s[k] for k in found) <= SEED_WORDS or last - s[i] + 2 * MARGIN < least_words:
                    continue
                runs = np.array([(s[k], e[k], o[k]) for k in found], np.int32)
                rows.append((ids[text[a]], int(other[a]), s[i], last, o[i], other_last, runs.tobytes()))
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = zip(*rows) if rows else [[]] * 7
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                        names=["id", "other", "first", "last", "other_first", "other_last", "runs"])
    return build


def extend(equal: np.ndarray, change_cost: float) -> int:
    """How far a passage goes on along ``equal`` words before changes outweigh them."""
    total = np.cumsum(np.where(equal, 1, -change_cost))
    return int(total.argmax()) + 1 if len(total) and total.max() > 0 else 0


def align(x: np.ndarray, y: np.ndarray, runs: np.ndarray, change_cost: float) -> tuple[int, int, int, int, int]:
    """Align two word sequences along a chain: bounds in both, and equal words.

    ``runs`` holds start, end and other start of each run within ``x`` and ``y``.
    """
    (a, _, b), (_, end, _) = runs[0], runs[-1]
    n = min(a, b)
    before = extend(x[a - n:a][::-1] == y[b - n:b][::-1], change_cost)
    other_end = runs[-1][2] + end - runs[-1][0]
    n = min(len(x) - end, len(y) - other_end)
    after = extend(x[end:end + n] == y[other_end:other_end + n], change_cost)
    first, last = a - before, end + after
    equal, at = 0, first
    for k, (start, stop, other) in enumerate(runs):
        shift = other - start
        upto = last if k == len(runs) - 1 else runs[k + 1][0]
        part = np.arange(at, max(at, upto))
        place = part + shift
        same = (place >= 0) & (place < len(y))
        same[same] = x[part[same]] == y[place[same]]
        if k < len(runs) - 1:
            # between two runs, the first diagonal holds up to where the second is better
            after_shift = part + runs[k + 1][2] - runs[k + 1][0]
            other_same = (after_shift >= 0) & (after_shift < len(y))
            other_same[other_same] = x[part[other_same]] == y[after_shift[other_same]]
            left = np.concatenate([[0], np.cumsum(same)])
            right = np.concatenate([np.cumsum(other_same[::-1])[::-1], [0]])
            equal += int((left + right).max())
        else:
            equal += int(same.sum())
        at = max(at, upto)
    return first, last, b - before, other_end + after, equal


def settle_chain(x: np.ndarray, y: np.ndarray, runs: np.ndarray, least_words: int,
                 percent: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The passages along a chain, aligned; one that agrees too little is split at its widest gap.

    So passages in the same order in both texts are found whatever lies between.
    """
    parts = [runs]
    while parts:
        runs = parts.pop()
        first, last, *_ = align(x, y, runs, CHANGE_COSTS[-1])
        start, end, other = runs.T
        # runs that overlap are different ways to go on, one of which may reach farther alone
        if last - first < least_words and (start[1:] >= end[:-1]).all():
            continue
        for change_cost in CHANGE_COSTS:
            a, b, c, d, equal = found = align(x, y, runs, change_cost)
            if b - a >= least_words and 100 * equal >= percent * max(b - a, d - c):
                yield found
                break
        else:
            if len(runs) == 1:
                continue
            gap = np.maximum(start[1:] - end[:-1], other[1:] - other[:-1] - (end - start)[:-1])
            at = int(gap.argmax()) + 1
            parts += [runs[at:], runs[:at]]


def align_chains(chains: DataFrame, docs: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Keep chains whose aligned words make a passage; word hashes stand for words."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in word_batches(batch.column(1), lower=True):
                short = words.hash.astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:to], pa.array(
                        [short[a:b].tobytes() for a, b in zip(words.first, words.first[1:])], pa.binary())],
                    names=["id", "words"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                runs = np.frombuffer(r["runs"], np.int32).reshape(-1, 3) - [r["low"], r["low"], r["other_low"]]
                x, y = np.frombuffer(r["own_words"], np.uint16), np.frombuffer(r["other_words"], np.uint16)
                if runs[:, 1].max() > len(x) or (runs[:, 2] + runs[:, 1] - runs[:, 0]).max() > len(y):
                    continue  # another text under the same id
                for a, b, c, d, equal in settle_chain(x, y, runs, least_words, percent):
                    rows.append((r["id"], a + r["low"], b + r["low"], r["source"],
                                 c + r["other_low"], d + r["other_low"], equal))
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                names=["id", "start", "end", "source", "source_start", "source_end", "n_equal"])

    spark = docs.sparkSession
    needed = chains.select("id").union(chains.select("source")).distinct()
    folder = new_run_dir(spark, "passages")
    docs.mapInArrow(code, "id bigint, words binary").join(needed, "id", "left_semi") \
        .groupBy("id").agg(F.min("words").alias("words")).write.parquet(folder)
    coded = spark.read.parquet(folder)
    cut = lambda words, low, high: F.expr(f"substring({words}, int(2 * {low} + 1), int(2 * ({high} - {low})))")
    sliced = chains.withColumns({
        "low": F.greatest(F.lit(0), F.col("first") - MARGIN),
        "other_low": F.greatest(F.lit(0), F.col("other_first") - MARGIN)}) \
        .join(coded, "id").withColumn("own_words", cut("words", "low", f"(last + {MARGIN})")).drop("words") \
        .join(coded.withColumnRenamed("id", "source"), "source") \
        .withColumn("other_words", cut("words", "other_low", f"(other_last + {MARGIN})")).drop("words")
    return sliced.select("id", "source", "low", "other_low", "runs", "own_words", "other_words") \
        .mapInArrow(settle, PASSAGES)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document has too.

    Columns: id, word range ``start`` to ``end``, the earlier document ``source``
    with its range, and ``n_equal`` words of the alignment, at least ``percent``
    of its length. The first document with a passage is only listed as source.
    Null texts have no words. Rows without an id are left out, and of several
    texts under one id, one counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")) \
        .where(F.col("id").isNotNull())
    folder = new_run_dir(spark, "passages")
    pack_blocks(docs, SMALLER_BLOCKS * count_blocks(docs, "text"), find_seeds(least_words), sort_seeds,
                squeezed=True) \
        .groupBy("block").applyInArrow(match_block(seed_sizes(least_words)), MATCHES).write.parquet(folder)
    matched = spark.read.parquet(folder)
    numbers = matched.where("ids is not null").select(
        F.col("chunk"), F.posexplode("ids").alias("text", "source")) \
        .select((F.shiftleft("chunk", 16) + F.col("text")).alias("other"), "source")
    folder = new_run_dir(spark, "passages")
    matched.groupBy("chunk").applyInArrow(chain_chunk(least_words), CHAINS) \
        .join(numbers, "other").where("id != source").write.parquet(folder)
    found = align_chains(spark.read.parquet(folder), docs, least_words, percent)
    return found.withColumnRenamed("id", id_col)


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Cut repeated passages from the documents that are not their first source.

    Texts without passages stay as they are; all columns stay. A document that
    was nothing but repeated passages goes.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(r"[^\x20\x09-\x0D]+")
        for batch in batches:
            column = batch.schema.get_field_index(text_col)
            texts, left = [], []
            for text, spans in zip(batch.column(column).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                if spans and text:
                    places = [m.start() for m in word.finditer(text)] + [len(text)]
                    kept, at = [], 0
                    for span in sorted(spans, key=lambda s: s["start"]):
                        kept.append(text[at:max(at, places[min(span["start"], len(places) - 1)])])
                        at = max(at, places[min(span["end"], len(places) - 1)])
                    text = "".join(kept) + text[at:]
                texts.append(text)
                left.append(not spans or word.search(text or "") is not None)
            columns = [*batch.columns[:-1]]
            columns[column] = pa.array(texts, batch.schema.field(column).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]) \
                .filter(pa.array(left, pa.bool_()))

    ship_package(docs.sparkSession)
    spans = passages.groupBy(F.col(id_col).alias("id")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")).alias("_found")
    # qualified names, as the documents may have any columns
    same = F.col(f"_docs.`{id_col}`") == F.col("_found.id")
    return docs.alias("_docs").join(spans, same, "left") \
        .select("_docs.*", F.col("_found.spans").alias("_spans_of_passages")).mapInArrow(cut, docs.schema)
