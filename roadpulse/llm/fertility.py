"""Quality rules from how well public vocabularies fit a text.

A tokenizer trained on ordinary writing needs more tokens per character for
symbol noise, keys and shouting, and few different tokens for repetition. Each
document is measured with a byte-level vocabulary (characters per token, token
entropy) and with a piece vocabulary (share of characters that it can write
only as bytes). Measures outside the band of the document's language reject it.
The bands are medians and quartiles over all documents of a language, so the
same rules hold for languages that a vocabulary fits well or badly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.words import Words, mix, word_batches
from roadpulse.session import new_run_dir, ship_package

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+|"
                 r" ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: First bytes of the UTF-8 characters of some scripts, up to the next entry.
SCRIPTS = ((0x41, "latin"), (0xCE, "greek"), (0xD0, "cyrillic"), (0xD5, "semitic"),
           (0xE0, "indic"), (0xE3, "east-asian"), (0xEE, "other"))

MEASURES = ("chars_per_token", "token_entropy", "byte_share")

SCHEMA = ("{id} bigint, language string, n_words bigint, word_chars bigint, n_symbols bigint, "
          "n_dup_lines bigint, n_repeat_words bigint, n_tokens bigint, "
          "chars_per_token double, token_entropy double, byte_share double")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LATER_BYTE = (np.arange(256) & 0xC0) == 0x80


def repeated_words(words: Words, size: int = 8) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found twice in it."""
    at, h = words.windows(size)
    key = mix(h + mix(words.text[at].astype(np.uint64)))
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    twice = at[count[group] > 1]
    n = len(words.hash) + 1
    depth = np.cumsum(np.bincount(twice, minlength=n) - np.bincount(twice + size, minlength=n))
    return per_text(depth[:-1] > 0, words.first)


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    feed = np.flatnonzero(words.data == 10)
    start = np.union1d(words.offset[:-1], feed + 1)
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    end = end - (words.data[end - 1] == 10)
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    text = np.searchsorted(words.offset, start, "right") - 1
    key = mix(words.ranges.of(start, end) + mix(text.astype(np.uint64)))
    n = len(words.offset) - 1
    _, first = np.unique(key, return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``edges``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def main_script(data: bytes) -> str:
    """The script with most of a text's letters; ``latin`` when it has none."""
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    count[0x80:0xC0] = count[0x5B:0x61] = count[0x7B:0x80] = 0
    edges = [at for at, _ in SCRIPTS]
    return SCRIPTS[int(np.argmax(np.add.reduceat(count, edges)))][1]


def load_vocabularies(folder: str):
    """The byte-level tokenizer, and which code points the piece vocabulary has."""
    import sentencepiece
    import tiktoken

    with open(os.path.join(folder, BYTE_VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokenizer = tiktoken.Encoding("fertility", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
    known = np.zeros(0x110000, bool)
    for i in range(pieces.get_piece_size()):
        if len(piece := pieces.id_to_piece(i)) == 1:
            known[ord(piece)] = True
    known[0x20] = True
    return tokenizer, known


def token_measures(text: str, tokenizer, known: np.ndarray) -> tuple[int, float, float, float]:
    """Tokens, characters per token, entropy against its maximum, share of byte characters."""
    tokens = tokenizer.encode_to_numpy(text)
    if not len(tokens):
        return 0, 0.0, 0.0, 0.0
    share = np.unique(tokens, return_counts=True)[1] / len(tokens)
    entropy = float(-(share * np.log2(share)).sum() / np.log2(max(2, len(tokens))))
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return len(tokens), len(points) / len(tokens), entropy, float(1 - known[points].mean())


def measure_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id",
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Word counts and vocabulary measures of every whole text, one row per row.

    A null text counts as empty. Without a language, the script stands in.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_vocabularies(tokenizer_dir)
        for batch in batches:
            ids, texts, languages = batch.columns
            for row, to, w in word_batches(texts):
                data = w.data.tobytes()
                own = [data[a:b] for a, b in zip(w.offset[:-1], w.offset[1:])]
                tokens = [token_measures(x.decode("utf-8", "replace"), tokenizer, known) for x in own]
                first_bytes = np.concatenate([[0], np.cumsum(~_LATER_BYTE[w.data])])
                language = [lang or main_script(x)
                            for lang, x in zip(languages[row:to].to_pylist(), own)]
                yield pa.RecordBatch.from_arrays([
                    ids[row:to], pa.array(language), pa.array(np.diff(w.first)),
                    pa.array(per_text(first_bytes[w.end] - first_bytes[w.start], w.first)),
                    pa.array(per_text(_SYMBOL[w.data], w.offset)),
                    pa.array(repeated_lines(w)), pa.array(repeated_words(w)),
                    *(pa.array(x) for x in zip(*tokens)),
                ], names=[id_col, "language", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", "n_tokens", *MEASURES])

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("bigint"), text_col, F.col(lang_col).cast("string")) \
        .mapInArrow(measure, SCHEMA.format(id=id_col))


def language_bands(measured: DataFrame, width: float = 2.0) -> DataFrame:
    """Median and allowed distance of each measure per language, over all documents.

    The distance is ``width`` times the distance of the quartiles, and at
    least a fiftieth of the measure's range, so that a language of equal texts
    does not reject small differences.
    """
    quartiles = [F.percentile_approx(F.when(F.col("n_tokens") > 0, F.col(m)),
                                     [0.25, 0.5, 0.75], 10000).alias(m) for m in MEASURES]
    bands = measured.groupBy("language").agg(*quartiles)
    return bands.select("language", *[
        c for m in MEASURES for c in (
            F.col(m)[1].alias(f"{m}_middle"),
            F.greatest((F.col(m)[2] - F.col(m)[0]) * width, F.lit(0.02)).alias(f"{m}_reach"))])


def fertility_rules(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang",
                    short_text_tokens: int = 200) -> DataFrame:
    """Measure every document and judge it against its language's bands.

    Measures scatter more in short texts: the reach grows by the square root
    of 1 + ``short_text_tokens`` / tokens. Too few characters per token or too
    little entropy rejects, and so do too many characters written as bytes; an
    excess of the good does not. Documents of fewer than 20 words, or with over
    30 % of their words in repeated windows, fail before that.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "fertility")
    measure_documents(docs, tokenizer_dir, id_col, text_col, lang_col).write.parquet(folder)
    measured = spark.read.parquet(folder)
    # a table of known size: while it is small it goes to all tasks, and no language to one
    folder = new_run_dir(spark, "fertility")
    language_bands(measured).write.parquet(folder)
    bands = spark.read.parquet(folder)
    slack = F.sqrt(1 + short_text_tokens / F.greatest(F.col("n_tokens"), F.lit(1)))
    inside = F.lit(True)
    for measure, sign in (("chars_per_token", 1), ("token_entropy", 1), ("byte_share", -1)):
        inside &= (F.col(measure) - F.col(f"{measure}_middle")) * sign >= -F.col(f"{measure}_reach") * slack
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.join(bands, "language", "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept"),
        "language", "n_tokens", *MEASURES)
