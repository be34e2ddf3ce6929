"""The corpus operators on small rows, against plain versions of what they compute.

All texts here are made up for the tests.
"""

import collections
import math
import os
import random
import re
import zlib

import pytest

from roadpulse.llm import (
    compression, contamination, fertility, html_text, passages, pieces, sharding, similarity, toxicity, warc)
from roadpulse.llm.components import connected_components
from roadpulse.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, id string, words int, _id int"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def words_of(text):
    return WORD.findall(lower(text))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, repeated, near-equal, empty, missing, long and odd texts."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéß日", k=pick.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(pick.choices(vocabulary, k=n))
    base, shared = say(120).split(), say(70)
    rows = [say(pick.randint(30, 200)) for _ in range(25)]
    for _ in range(12):
        copy = list(base)
        copy[pick.randrange(120)] = "changed"
        rows.append(" ".join(copy))
    rows += [f"{say(40)} {shared} {say(50)}" for _ in range(4)]
    rows += [rows[0], rows[0].upper(), None, None, "", " \t\n", "one", "one", "two words", "x" * 50_000,
             "la " * 3000, "▁ a  b c\x00\n\n\r", "!!! ??? ***", say(9000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_similar_documents_equal_all_pairs(docs, texts):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words_of(t)) else set()
            for i, t in enumerate(texts)}
    root = dict.fromkeys(sets)
    for i in sets:
        root[i] = i
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{100 + i: 100 for i in range(30)}}


def test_passages_find_every_repeated_window(docs, texts):
    places = collections.defaultdict(set)
    for i, t in enumerate(texts):
        w = words_of(t)
        for k in range(len(w) - 49):
            places[tuple(w[k:k + 50])].add(i)
    found = passages.repeated_passages(docs).collect()
    listed = {r.doc_id for r in found} | {r.source for r in found}
    assert {i for own in places.values() if len(own) > 1 for i in own} <= listed
    assert all(r.end - r.start >= 50 and r.doc_id != r.source for r in found)


def repeated_words(spark, rows):
    """The numbers of the repeated words of each document, by document."""
    found = collections.defaultdict(set)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").coalesce(1)
    for r in passages.repeated_passages(docs).collect():
        found[r.doc_id] |= set(range(r.start, r.end))
    return found


@pytest.fixture
def say():
    """Texts of so many words that no other text has."""
    number = iter(range(10**6))
    return lambda n: " ".join(f"w{next(number)}" for _ in range(n))


def test_two_shared_passages_with_own_words_between(spark, say):
    opening, closing = say(60), say(60)
    rows = [f"{opening} {say(100)} {closing}" for _ in range(2)]
    assert repeated_words(spark, rows) == {1: {*range(60), *range(160, 220)}}


def test_shared_passage_whose_parts_are_also_elsewhere(spark, say):
    one, two = say(30), say(30)
    rows = [f"{one} {say(40)}", f"{say(40)} {two}", f"{say(20)} {one} {two} {say(30)}",
            f"{one} {say(30)}", f"{say(30)} {two}", f"{say(50)} {one} {two} {say(10)}"]
    assert repeated_words(spark, rows) == {5: set(range(50, 110))}


def test_shortest_passages_among_texts_with_almost_all_of_them(spark, say):
    """Each notice is in many texts, mostly without some words at its ends."""
    pick, rows = random.Random(3), []
    for _ in range(40):
        notice = say(pick.randint(50, 53)).split()
        for _ in range(12):
            a, b = pick.choice([(0, 0), (0, 1), (1, 0), (2, 2), (0, 4), (4, 0), (3, 0)])
            part = " ".join(notice[a:len(notice) - b])
            rows.append(f"{say(pick.randint(0, 9))} {part} {say(pick.randint(0, 9))}")
            if pick.random() < 0.2:
                rows[-1] += f" {' '.join(notice)} {say(3)}"
    pick.shuffle(rows)
    found, known = repeated_words(spark, rows), set()
    for i, text in enumerate(rows):
        w = text.split()
        windows = {k: tuple(w[k:k + 50]) for k in range(len(w) - 49)}
        for k, window in windows.items():
            assert window not in known or set(range(k, k + 50)) <= found[i]
        known |= set(windows.values())


def test_every_copy_of_a_passage_and_runs_of_one_word(spark, say):
    notice, run = say(60), "la " * 200
    rows = [f"{say(20)} {notice} {say(30)}", f"{notice} {say(100)} {notice} {say(10)}",
            f"{say(30)} {run} {say(5)}", f"{say(7)} {run} {say(40)}"]
    assert repeated_words(spark, rows) == {1: {*range(60), *range(160, 220)}, 3: set(range(7, 207))}


def test_short_passages_with_many_changed_words(spark, say):
    rows = []
    for _ in range(20):
        notice = say(60).split()
        changed = [say(1) if i % 7 == 4 else w for i, w in enumerate(notice)]
        rows += [f"{say(20)} {' '.join(notice)} {say(30)}", f"{say(40)} {' '.join(changed)} {say(10)}"]
    assert repeated_words(spark, rows) == {i: set(range(40, 100)) for i in range(1, 40, 2)}


def test_removed_passages_leave_the_rest(spark):
    docs = spark.createDataFrame([(1, "a b  c d\ne"), (2, "a b"), (3, None)], "doc_id bigint, text string")
    spans = spark.createDataFrame([(1, 1, 3), (1, 2, 4)], "doc_id bigint, start bigint, end bigint")
    got = {r.doc_id: r.text for r in passages.remove_passages(docs, spans).collect()}
    assert got == {1: "a e", 2: "a b", 3: None}


@pytest.mark.parametrize("block_bytes", [8 << 20, 60])
def test_contamination_equals_all_windows(spark, docs, texts, block_bytes):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"q1": texts[3][:200], "q2": "two WORDS", "q3": None, "q4": "la " * 30, "q5": " ".join(texts[5].split()[4:15])}
    windows = collections.defaultdict(set)
    for name, text in items.items():
        w = word.findall(lower(text))
        for k in range(max(len(w) - 9, bool(w))):
            windows[tuple(w[k:k + 10])].add(name)
    want = {}
    for i, t in enumerate(texts):
        w, hit, names = word.findall(lower(t)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    names |= own
        want[i] = (len(w), len(hit), len(names))
    found = contamination.find_passages(
        docs, spark.createDataFrame(list(items.items()), "item_id string, text string"), block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in contamination.contamination_report(found).collect()}
    assert got == want
    for row in found.where("doc_id = 3").collect():
        assert lower(texts[3])[row.passages[0].start:row.passages[0].end] in lower(items["q1"])


def test_pieces_repeat_and_decode(docs, texts):
    encoded = pieces.encode_documents(docs, vocabulary())
    first = {r.doc_id: r.pieces for r in encoded.collect()}
    again = {r.doc_id: r.pieces for r in pieces.encode_documents(docs.repartition(1), vocabulary()).collect()}
    other = {r.doc_id: r.pieces for r in pieces.encode_documents(docs, vocabulary(), seed=1).collect()}
    assert first == again != other
    assert encoded.where("not lossless").count() == 0
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, vocabulary()).collect()}
    assert decoded == dict(enumerate(texts))


def test_fertility_counts_words_lines_and_repetition(docs, texts):
    got = {r.doc_id: r for r in fertility.fertility_rules(docs, os.environ["TOKENIZER_DIR"]).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        windows = collections.Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_word_scores_equal_a_plain_count(docs, texts):
    tokens = {i: [*words_of(t), None] for i, t in enumerate(texts)}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    count = collections.Counter(w for i, own in tokens.items() if i not in held_out for w in own)
    whole = sum(count.values())
    for r in compression.score_texts(docs).collect():
        want = sum(math.log10((count[w] + 0.1) / (whole + 0.1 * (len(count) + 1))) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(want, rel=1e-9) and r.score < 0
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held_out, len(tokens[r.doc_id]), whole)


def test_model_parts_give_the_same_scores(docs, monkeypatch):
    whole = {r.doc_id: r.score for r in compression.score_texts(docs).collect()}
    monkeypatch.setattr(compression, "MODEL_GRAMS", 4000)
    parts = {r.doc_id: r.score for r in compression.score_texts(docs).collect()}
    assert parts == pytest.approx(whole, rel=1e-5)


def test_shards_fit_and_cover_all_rows(docs, texts):
    rows = sharding.assign_shards(docs.union(docs).union(docs), 20_000).collect()
    assert len(rows) == 3 * len(texts)
    size = collections.Counter()
    for r in rows:
        size[r.shard] += r.n_bytes
    assert all(size[r.shard] == r.shard_bytes and (r.shard_bytes <= 20_000 or r.shard_rows == 1) for r in rows)
    assert not any(a != b and b.startswith(a) for a in size for b in size)


def test_archived_pages_come_back(spark):
    page = "<p>" + "é" * 100
    rows = [(1, "http://a/\nb", page), (2, None, page), (3, "u", None), (4, "u", "x"), (5, "u", "x"), (-6, "u", page + "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(pages, new_run_dir(spark, "test")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        i: ("revisit", 1) if i == 2 else ("response", None) for i, _, _ in rows}
    assert all(r.payload == b"" if i == 2 else r.payload.decode() == (html or "")
               for i, _, html in rows for r in [got[i]])


def test_page_text_leaves_the_frame_out(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=/>Menu</a></nav><div class='post-{0}'>"
            "<h1>Head &amp; line</h1><p>Some  words<br>more<p>Last {0}<div class=comments>me too</div></div>"
            "<script>x='</p>'</script><footer>&copy;</footer>")
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(3)] + [(8, None, None), (9, "bad", "plain < text")]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"Head & line\nSome words more\nLast {i}" for i in range(3)}, 8: "", 9: "plain < text"}


@pytest.mark.parametrize("layout", ["div class='content has-sidebar'", "div class='post no-comments'", "form", "div class=has-header"])
def test_page_text_within_a_layout_named_like_boilerplate(layout):
    page = (f"<body><{layout}><p>{'An article. ' * 20}</p><div class=sidebar>Other news</div>"
            f"</{layout.split()[0]}><p>Small print</p></body>")
    read = [words for _, read, words, _ in html_text.blocks_of(page) if read]
    assert read == [("An article. " * 20).strip(), "Small print"]


def test_page_text_keeps_headline_and_lead(spark):
    page = ("<body><nav>Menu</nav><article><h1>Headline</h1><p>The lead.</p><div class=body><p>"
            + "Body text. " * 30 + "</p></div></article></body>")
    pages = spark.createDataFrame([(1, "http://h.example/x", page)], "page_id bigint, url string, html string")
    assert html_text.extract_text(pages).first().text == "Headline\nThe lead.\n" + ("Body text. " * 30).strip()


def test_toxicity_learns_from_votes(spark):
    pick = random.Random(2)
    calm = ["".join(pick.choices("aeiourstln", k=6)) for _ in range(300)]
    rows = []
    for i in range(600):
        words = pick.choices(calm, k=40)
        if i % 5 == 0:
            words[3:3] = pick.choices(["grumbold", "snarkfit", "vexwort"], k=3)
        rows.append((i, " ".join(words) if i else None, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scores = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).where("held_out").collect()
    assert scores and all(r.predicted == int(r.doc_id % 5 == 0) for r in scores if r.doc_id)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for frame in (similarity.similar_documents(docs), passages.repeated_passages(docs),
                  contamination.find_passages(docs, items), pieces.encode_documents(docs, vocabulary()),
                  fertility.fertility_rules(docs, os.environ["TOKENIZER_DIR"]), compression.score_texts(docs),
                  sharding.assign_shards(docs), warc.archive_pages(pages, new_run_dir(spark, "test")),
                  html_text.extract_text(pages), toxicity.score_toxicity(docs, labels)):
        assert frame.count() == 0
