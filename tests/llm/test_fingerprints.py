"""Fingerprints of made-up texts."""

import base64
import collections
import math
import random

import numpy as np
import pytest

from roadpulse.llm import fingerprints as fp
from roadpulse.llm.words import Powers

TEXTS = "doc_id bigint, text string, level int, windows int"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefgéß日", k=pick.randint(2, 9))) for _ in range(500)]
    say = lambda n: " ".join(pick.choices(words, k=n))
    texts = [say(pick.randint(5, 900)) for _ in range(60)]
    texts += [texts[0], None, "", "a", "short", "la " * 4000, "=" * 5000, say(30_000), "x" * 16]
    return texts


@pytest.fixture(scope="module")
def printed(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(rows)], TEXTS).repartition(3)
    ranks = fp.rarity(docs)
    out = fp.add_fingerprints(docs, {"text": "print"}, ranks)
    assert out.columns == ["doc_id", "text", "level", "windows", "print"]
    return ranks, {row.doc_id: row.print for row in out.collect()}


def entropy(window):
    return -sum(n / fp.WINDOW * math.log2(n / fp.WINDOW) for n in collections.Counter(window).values())


def test_levels_follow_the_entropy():
    data = np.array(random.Random(1).choices(b"abcdefgh", k=3000), np.uint8)
    levels = fp.entropy_levels(data)
    want = [(1 - entropy(data[i:i + fp.WINDOW].tolist()) / math.log2(fp.WINDOW)) * (fp.LEVELS - 1)
            for i in range(len(data) - fp.WINDOW + 1)]
    assert len(levels) == len(want) and np.abs(levels - want).max() < 1


def test_features_are_the_rarest_windows_of_their_neighbourhoods(rows, printed):
    """One text at a time, by plain loops, against all texts at once."""
    ranks, prints = printed
    for number, text in enumerate(rows[:12]):
        data = text.encode()
        level = fp.entropy_levels(np.frombuffer(data, np.uint8))
        votes = collections.Counter()
        for start in range(len(level)):
            around = range(start, min(start + fp.WINDOW, len(level)))
            winner = min(around, key=lambda i: (ranks[level[i]], i))
            votes[winner] += 1 if start else fp.LEAST_VOTES
        chosen = {data[i:i + fp.WINDOW] for i, n in votes.items() if n >= fp.LEAST_VOTES}
        windows = b"".join(sorted(chosen))
        offset = np.arange(0, len(windows) + 1, fp.WINDOW)
        hashes = fp.RangeHashes(np.frombuffer(windows, np.uint8), Powers()).of(offset[:-1], offset[1:])
        found = fp.features(np.frombuffer(data, np.uint8), np.array([0, len(data)]), ranks, Powers())[1]
        assert sorted(found) == sorted(hashes)
        filters = fp.filters(np.zeros(len(found), np.int64), found, 1)[0]
        assert base64.b64decode(prints[number]) == filters
        assert len(filters) == -(-len(found) // fp.FILTER_FEATURES) * fp.FILTER_BYTES


def test_likeness_follows_what_texts_share(spark, rows, printed):
    ranks, prints = printed
    assert prints[0] == prints[60] and prints[61] == prints[62] == ""
    assert all(prints[n] for n in range(63, len(rows)))
    long = [n for n in range(60) if len(rows[n]) > 2000]
    pairs = []
    for a, b in zip(long, long[1:]):
        half = len(rows[a]) // 2
        pairs.append((rows[a], rows[b], rows[a][:half] + rows[b][:half], rows[b][:half] + rows[a]))
    texts = spark.createDataFrame(pairs, "a string, b string, half string, later string")
    found = fp.add_fingerprints(texts, {c: f"{c}_print" for c in texts.columns}, ranks)
    same, other, half, later = (fp.likeness("a_print", f"{c}_print") for c in texts.columns)
    for row in found.select(same, other, half, later).collect():
        assert row[0] == 1 and row[1] < .1 and .35 < row[2] < .75 and row[3] > .75
    assert fp.shared_bits("", "") == 1 and fp.shared_bits("", prints[0]) == 0
    assert fp.shared_bits(prints[3], prints[9]) == fp.shared_bits(prints[9], prints[3])


def test_no_texts(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert not fp.add_fingerprints(empty, {"text": "print"}, fp.rarity(empty)).collect()
