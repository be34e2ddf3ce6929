"""Find passages of benchmark questions and answers in documents.

Texts are normalised to lower-case words. A document is contaminated where it
holds a window of consecutive words of an item; an item shorter than the window
counts as a whole. One Aho-Corasick automaton holds a phrase of half a window
from every half window of the items, so every window contains one, and the
automaton's size follows the items' text instead of the number of windows. Each
phrase that the single scan finds is extended word by word along its item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.words import NOT_ALPHANUMERIC
from roadpulse.session import new_run_dir, ship_package

#: Maps bytes to lower case, and every byte that is in no word to a space.
NORMAL = bytes(0x20 if other else b + 32 * (0x41 <= b < 0x5B)
               for b, other in enumerate(NOT_ALPHANUMERIC))

PASSAGE = "struct<item_id string, first_word bigint, end_word bigint, start bigint, end bigint>"


class ItemScanner:
    """Finds windows of the given items' words in texts."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        import ahocorasick

        self.window = window
        self.names = [name for name, _ in items]
        self.words = [text.encode().translate(NORMAL).split() for _, text in items]
        phrases: dict[bytes, list[tuple[int, int]]] = {}
        half = max(1, window // 2)
        for item, words in enumerate(self.words):
            size = half if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, half) if size else ():
                phrases.setdefault(b" ".join(words[at:at + size]), []).append((item, at))
        self.automaton = ahocorasick.Automaton()
        for phrase, places in phrases.items():
            self.automaton.add_word(f" {phrase.decode('latin-1')} ", (phrase.count(b" ") + 1, places))
        if phrases:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Items with the first and end word of each longest run that holds a window."""
        if not len(self.automaton) or not words:
            return []
        line = b" " + b" ".join(words) + b" "
        matches = list(self.automaton.iter(line.decode("latin-1")))
        if not matches:
            return []
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
        ends = np.searchsorted(spaces, [end for end, _ in matches])
        seen: dict[tuple[int, int], int] = {}
        runs = []
        for end, (_, (size, places)) in zip(ends.tolist(), matches):
            for item, at in places:
                own, shift = self.words[item], end - size - at
                if seen.get((item, shift), 0) >= end:
                    continue
                first, last = end - size, end
                while first > max(0, shift) and words[first - 1] == own[first - 1 - shift]:
                    first -= 1
                while last < min(len(words), len(own) + shift) and words[last] == own[last - shift]:
                    last += 1
                seen[item, shift] = last
                if last - first >= min(self.window, len(own)):
                    runs.append((item, first, last))
        return runs

    def passages(self, text: str | None) -> tuple[int, list[dict]]:
        """A text's number of words, and its passages with offsets in code points."""
        plain = (text or "").encode("utf-8", "replace")
        normal = plain.translate(NORMAL)
        words = normal.split()
        if not (runs := self.find(words)):
            return len(words), []
        spans = [m.span() for m in re.finditer(rb"[^ ]+", normal)]
        points = np.cumsum((np.frombuffer(plain, np.uint8) & 0xC0) != 0x80)
        return len(words), [
            {"item_id": self.names[item], "first_word": first, "end_word": last,
             "start": int(points[spans[first][0]]) - 1, "end": int(points[spans[last - 1][1] - 1])}
            for item, first, last in runs]


def _scan(docs: DataFrame, items: list[tuple[str | None, str]], window: int, keep_text: bool) -> DataFrame:
    """Add the items' passages to those that the column ``passages`` already has."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = ItemScanner(shared.value, window)
        for batch in batches:
            ids, texts, before = batch.columns
            found = [scanner.passages(text.as_py()) for text in texts]
            old = before.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [ids, texts if keep_text else pa.nulls(len(texts), pa.string()),
                 pa.array([a + b for a, (_, b) in zip(old, found)], before.type),
                 pa.array([n for n, _ in found], pa.int64())],
                names=["_id", "_text", "passages", "n_words"])

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.select("_id", "_text", "passages").mapInArrow(
        scan, f"_id {kind}, _text string, passages array<{PASSAGE}>, n_words bigint")


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  block_bytes: int = 8 << 20) -> DataFrame:
    """One row per document row: id, ``n_words`` and ``passages`` of the items.

    A passage has the item's id, its word range, and its range of code points in
    the original text. Null texts have no words. Items are broadcast in blocks
    of about ``block_bytes`` of text, and every block scans all documents; one
    block holds all public benchmarks of usual size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col(item_id_col).cast("string").alias("item_id"),
                         F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                        F.array().cast(f"array<{PASSAGE}>").alias("passages"))
    for block in range(blocks):
        if block:  # one automaton in a task's memory at a time
            folder = new_run_dir(spark, "contamination")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _scan(found, [tuple(row) for row in part.collect()], window, block < blocks - 1)
    return found.select(F.col("_id").alias(id_col), "n_words", "passages")


def covered_words(passages: Column) -> Column:
    """How many words lie in at least one passage."""
    words = F.transform(passages, lambda p: F.sequence(p["first_word"], p["end_word"] - 1))
    return F.size(F.array_distinct(F.flatten(words))).cast("bigint")


def contamination_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Digest of ``find_passages``: hit words and items per document."""
    ids = F.array_distinct(F.transform("passages", lambda p: p["item_id"]))
    return found.select(
        id_col, "n_words", covered_words(F.col("passages")).alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(ids), ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"), "passages")
