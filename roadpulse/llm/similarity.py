"""Join documents whose sets of word shingles are alike, exactly and at scale.

The overlap of two documents is an entry of the product of the incidence matrix
of documents and shingles with its transpose. Almost all of that product need not
be computed, because sizes bound it:

* a partner of a document with n shingles has at least 80 % of n in common with
  it, so a document with fewer shingles that occur elsewhere has none;
* documents with equal sets stand for each other;
* two alike documents share one of their rarest shingles, of which each lists a
  fifth, so only documents on a common list meet;
* documents on a list are first held against its most typical one. What both
  share with that one, and what they have besides, bounds their own overlap.

The rest is compared exactly, and components follow from the links found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.incidence import TEXT_BITS, TEXT_MASK, count_blocks, count_keys, entries_of, merge_block, pack_blocks
from roadpulse.llm.words import Words, mix
from roadpulse.session import new_run_dir, ship_package

#: Documents of a list that one task compares with as many others.
LIST_PART = 4096

SETS = ("id bigint, uid bigint, n bigint, sum_a bigint, sum_b bigint, "
        "n_shared bigint, typical double, keys binary")
LIST = "key bigint, uid bigint, n bigint, n_shared bigint, typical double"


def shingle_keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and texts of all shingles; a shorter text is one shingle."""
    at, keys = words.windows(size)
    texts = [words.text[at]]
    found = [keys]
    count = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        h = np.full(len(short), n, np.uint64)
        for k in range(n):
            h = mix(h + words.hash[words.first[short] + k])
        found.append(h)
        texts.append(short)
    return np.concatenate(found), np.concatenate(texts)


def set_facts(keys: np.ndarray, texts: np.ndarray, ids: pa.Array):
    """Distinct entries of a chunk; each text's set size and two sums that identify its set."""
    entries = np.unique(entries_of(keys, texts))
    text = (entries & TEXT_MASK).astype(np.int64)
    key = entries >> TEXT_BITS
    facts = np.zeros((3, len(ids)), np.uint64)
    facts[0] = np.bincount(text, minlength=len(ids))
    np.add.at(facts[1], text, mix(key))
    np.add.at(facts[2], text, mix(~key))
    return entries, None, facts


def shared_entries(table: pa.Table) -> pa.Table:
    """Of a block, the entries whose key more than one text has, with its frequency class."""
    if table["block"][0].as_py() < 0:
        return table
    entries, edges, _ = merge_block(table)
    count = count_keys(entries >> TEXT_BITS)
    kept = count > 1
    grade = np.minimum(8 * np.log2(count), 255).astype(np.uint8)
    parts = [(entries[a:b][kept[a:b]].tobytes(), grade[a:b][kept[a:b]].tobytes())
             for a, b in zip(edges, edges[1:])]
    return pa.table({**{c: table[c] for c in table.column_names},
                     "entries": pa.array([p[0] for p in parts], pa.binary()),
                     "extra": pa.array([p[1] for p in parts], pa.binary())})


def gather_sets(percent: int):
    """Per chunk: every text's facts, and the shared keys of texts that can have a partner.

    Keys are ordered from rare to frequent, in the same order for all texts.
    """
    def gather(table: pa.Table) -> pa.Table:
        facts = [i for i, x in enumerate(table["ids"]) if x.is_valid][0]
        ids = table["ids"][facts].values
        n, sum_a, sum_b = np.frombuffer(table["facts"][facts].as_py(), np.uint64).reshape(3, -1).astype(np.int64)
        entries, _, grade = merge_block(table, np.uint8)
        text = (entries & TEXT_MASK).astype(np.int64)
        shared = np.bincount(text, minlength=len(ids))
        typical = np.bincount(text, grade, len(ids)) / np.maximum(n, 1)
        able = (100 * shared >= percent * n) & (n > 0)
        entries, grade, text = (x[able[text]] for x in (entries, grade, text))
        order = np.lexsort((entries, grade, text))
        keys, edges = (entries >> TEXT_BITS)[order], np.searchsorted(text[order], np.arange(len(ids) + 1))
        chunk = table["chunk"][0].as_py()
        return pa.table({
            "id": ids, "uid": np.arange(len(ids)) + (chunk << 16), "n": n, "sum_a": sum_a, "sum_b": sum_b,
            "n_shared": shared, "typical": typical,
            "keys": pa.array([keys[a:b].tobytes() if ok else None
                              for a, b, ok in zip(edges, edges[1:], able)], pa.binary())})
    return gather


def rare_lists(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest keys of each set, enough that alike sets have one in common."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uid, n, shared, typical, keys = batch.columns
            size, own = (x.to_numpy(zero_copy_only=False) for x in (n, shared))
            # keys that no other set has come first, and need no list
            most = np.maximum(size + (-percent * size // 100) + 1 - (size - own), 0)
            lists = [np.frombuffer(k.as_py(), np.int64)[:m] for k, m in zip(keys, most)]
            row = np.repeat(np.arange(len(size)), [len(x) for x in lists])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *lists])),
                 *(c.take(pa.array(row)) for c in (uid, n, shared, typical))],
                names=["key", "uid", "n", "n_shared", "typical"])

    return sets.select("uid", "n", "n_shared", "typical", "keys").mapInArrow(listed, LIST)


def compare_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Exact overlaps of pairs ``a``, ``b``: whether they are alike, and what ``a`` has of ``b``.

    ``bits`` marks the shared keys of ``b`` that ``a`` has; ``spare`` counts the
    shared keys of ``a`` that ``b`` lacks.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n_a, n_b, keys_a, keys_b = batch.columns
            out = []
            for size_a, size_b, x, y in zip(n_a.to_pylist(), n_b.to_pylist(), keys_a, keys_b):
                x, y = np.sort(np.frombuffer(x.as_py(), np.uint64)), np.frombuffer(y.as_py(), np.uint64)
                has = x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y if len(x) else np.zeros(len(y), bool)
                common = int(has.sum())
                out.append((100 * common >= percent * (size_a + size_b - common), common,
                            np.packbits(has).tobytes(), len(x) - common))
            linked, common, bits, spare = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [a, b, pa.array(linked, pa.bool_()), pa.array(common, pa.int64()),
                 pa.array(bits, pa.binary()), pa.array(spare, pa.int64())],
                names=["a", "b", "linked", "common", "bits", "spare"])

    side = lambda c: sets.select(F.col("uid").alias(c), F.col("n").alias(f"n_{c}"), F.col("keys").alias(f"keys_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b") \
        .select("a", "b", "n_a", "n_b", "keys_a", "keys_b") \
        .mapInArrow(compare, "a bigint, b bigint, linked boolean, common bigint, bits binary, spare bigint")


def open_pairs(percent: int):
    """Of a list's documents, the pairs of different components that may still be alike."""
    def compare(table: pa.Table) -> pa.Table:
        uid, n, shared, component, home, spare, own, part_a, part_b = (
            table[c].to_numpy() for c in ("uid", "n", "n_shared", "component", "home", "spare",
                                          "part", "part_a", "part_b"))
        bits = [np.frombuffer(x.as_py(), np.uint8) for x in table["bits"]]
        width = max(map(len, bits))
        marks = np.zeros((len(bits), width), np.uint8)
        for row, x in enumerate(bits):
            marks[row, :len(x)] = x
        found = []
        second = np.flatnonzero(own == part_b[0])
        for i in np.flatnonzero(own == part_a[0]):
            j = second[second > i] if part_a[0] == part_b[0] else second
            j = j[component[j] != component[i]]
            most = np.minimum(shared[i], shared[j])
            near = home[j] == home[i]
            both = np.bitwise_count(marks[j[near]] & marks[i]).sum(axis=1, dtype=np.int64)
            most[near] = np.minimum(most[near], both + np.minimum(spare[i], spare[j[near]]))
            j = j[(100 + percent) * most >= percent * (n[i] + n[j])]
            found.append(np.stack([np.minimum(uid[i], uid[j]), np.maximum(uid[i], uid[j])]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})
    return compare


def find_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all alike sets: columns ``a``, ``b``.

    Not every pair is listed, but two sets that are alike are always connected.
    """
    spark = sets.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        folder = new_run_dir(spark, "similarity")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    lists = stored(rare_lists(sets, percent))
    leaders = lists.groupBy("key").agg(
        F.count("*").alias("size"), F.max(F.struct("typical", "uid", "n", "n_shared")).alias("leader")
    ).where("size > 1")
    fits = (100 + percent) * F.least("n_shared", "leader.n_shared") >= percent * (F.col("n") + F.col("leader.n"))
    led = lists.join(leaders, "key").where(fits).select(
        F.col("uid").alias("a"), F.col("leader.uid").alias("b")).distinct()
    ranks = leaders.select(F.col("leader.uid").alias("b"), F.col("leader.typical").alias("rank")).distinct()
    led = stored(compare_sets(led, sets, percent))
    links = led.where("linked and a != b").select("a", "b")
    known = stored(connected_components(links))
    # the most typical leader, so that as many documents as possible have the same
    homes = led.join(ranks, "b").groupBy("a").agg(
        F.max_by(F.struct(F.col("b").alias("home"), "bits", "spare"), F.struct("rank", "b")).alias("own"))
    places = lists.join(homes.select(F.col("a").alias("uid"), "own.*"), "uid", "left") \
        .join(known.withColumnRenamed("node", "uid"), "uid", "left") \
        .select("key", "uid", "n", "n_shared", F.coalesce("component", "uid").alias("component"),
                F.coalesce("home", "uid").alias("home"), F.coalesce("spare", F.lit(0)).alias("spare"),
                F.coalesce("bits", F.lit(b"")).alias("bits"))
    places = stored(places)
    mixed = places.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                      F.max("component").alias("high")).where("low != high")
    parts = F.ceil(F.col("size") / LIST_PART)
    split = places.join(mixed.select("key", parts.alias("parts")), "key") \
        .withColumn("part", F.pmod(F.xxhash64("uid"), "parts")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumns({"part_a": F.least("part", "other"), "part_b": F.greatest("part", "other")})
    rest = split.groupBy("key", "part_a", "part_b").applyInArrow(open_pairs(percent), "a bigint, b bigint")
    rest = compare_sets(rest.distinct(), sets, percent).where("linked").select("a", "b")
    return links.union(stored(rest))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document row: id, ``n_shingles``, ``component_id``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent``. ``component_id`` is the smallest id that
    links reach. Texts without words, null texts included, link with nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    packed = pack_blocks(docs, count_blocks(docs, "text"), lambda words: shingle_keys(words, size), set_facts)
    columns = "block bigint, chunk bigint, entries binary, extra binary, ids array<bigint>, facts binary"
    folder = new_run_dir(spark, "similarity")
    packed.groupBy("block").applyInArrow(shared_entries, columns) \
        .groupBy("chunk").applyInArrow(gather_sets(percent), SETS).write.parquet(folder)
    sets = spark.read.parquet(folder)

    same = ["n", "sum_a", "sum_b"]
    groups = sets.where("n > 0").groupBy(*same).agg(F.min("uid").alias("uid"), F.min("id").alias("least_id"))
    folder = new_run_dir(spark, "similarity")
    groups.write.parquet(folder)
    groups = spark.read.parquet(folder)
    able = sets.where("keys is not null").join(groups.select("uid"), "uid", "left_semi")
    folder = new_run_dir(spark, "similarity")
    able.select("uid", "n", "n_shared", "typical", "keys").write.parquet(folder)
    components = connected_components(find_links(spark.read.parquet(folder), percent))

    groups = groups.join(components.withColumnRenamed("node", "uid"), "uid", "left") \
        .withColumn("component", F.coalesce("component", "uid"))
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    placed = groups.join(least, "component").select(*same, "component_id")
    return sets.select("id", *same).join(placed, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
