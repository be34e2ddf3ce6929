"""Toxicity scores from weak supervision.

Many weak voters look at a document: lexicons of words and word beginnings, and
patterns such as shouting. A generative label model estimates from all votes how
often each voter fires on toxic and on clean documents, and how much voters
repeat each other, without needing a label per document. Its posterior labels
then train a linear classifier, which scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.words import NOT_ALPHANUMERIC, HashIndex, Words, mix, word_batches
from roadpulse.session import new_run_dir, ship_package

#: Word beginnings that count as terms, in bytes; a whole word is a term too.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A term also counts as frequent in a text from one in so many words.
FREQUENT = 150
LEXICONS = 12
PATTERNS = ("shouting", "exclaiming", "masking")
VOTERS = LEXICONS + len(PATTERNS)

_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_MASKS = np.zeros(256, bool)
_MASKS[list(b"*#$%&@")] = True


def terms_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each word and of each of its beginnings."""
    text, size = words.text, words.end - words.start
    hashes, texts = [words.hash], [text]
    for n in BEGINNINGS:
        at = np.flatnonzero(size > n)
        hashes.append(words.ranges.of(words.start[at], words.start[at] + n))
        texts.append(text[at])
    return np.concatenate(hashes), np.concatenate(texts)


def is_frequent(count: np.ndarray, text: np.ndarray, words: Words) -> np.ndarray:
    """Whether terms make up at least one in ``FREQUENT`` words of their texts."""
    return count * FREQUENT >= np.diff(words.first)[text]


def count_terms(docs: DataFrame) -> DataFrame:
    """How many toxic and clean documents have each term, and have it frequently."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            for row, _, words in word_batches(batch.column(1), NOT_ALPHANUMERIC, lower=True):
                term, text = terms_of(words)
                _, once, times = np.unique(mix(term + mix(text.astype(np.uint64))),
                                           return_index=True, return_counts=True)
                term, text = term[once], text[once]
                often = is_frequent(times, text, words)
                for frequent, some in ((False, slice(None)), (True, often)):
                    found, group = np.unique(term[some], return_inverse=True)
                    n = np.bincount(group, minlength=len(found))
                    n_bad = np.bincount(group, toxic[row + text[some]], len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(np.full(len(found), frequent)),
                         pa.array(n_bad), pa.array(n - n_bad)],
                        names=["term", "frequent", "n_toxic", "n_clean"])

    return docs.select("toxic", "text").mapInArrow(
        count, "term bigint, frequent boolean, n_toxic bigint, n_clean bigint") \
        .groupBy("term", "frequent").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))


def mine_lexicon(docs: DataFrame, size: int = 3000, lift: float = 8.0,
                 least_share: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """The terms that mark toxic documents best, at most ``size``.

    Returns their hashes, and whether a text must have them frequently. A term
    needs ``least_share`` of the toxic documents, so that words that only a few
    copies of one text share do not count.
    """
    n_toxic, n_clean = docs.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                                F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    rate = (F.col("n_toxic") + 0.5) / (n_toxic + 1)
    other = (F.col("n_clean") + 0.5) / (n_clean + 1)
    best = count_terms(docs).where((F.col("n_toxic") >= max(3, least_share * n_toxic)) & (rate >= lift * other)) \
        .orderBy((F.col("n_toxic") * F.log(rate / other)).desc(), "term", "frequent").limit(size)
    rows = best.select("term", "frequent").collect()
    return (np.array([row["term"] for row in rows], np.int64).view(np.uint64),
            np.array([row["frequent"] for row in rows], bool))


def vote(docs: DataFrame, lexicon: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Every document's votes, as bits, and the numbers of its lexicon terms.

    A null text is empty: no voter fires. Columns: id, known, votes, terms.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, base = np.unique(lexicon, return_inverse=True)
        index = HashIndex(own, np.arange(len(own)))
        number = np.full((2, len(own)), -1)
        number[frequent.astype(int), base] = np.arange(len(lexicon))
        for batch in batches:
            texts = batch.column(2)
            for row, to, words in word_batches(texts, NOT_ALPHANUMERIC, lower=True):
                n = to - row
                hashes, text = terms_of(words)
                place, term = index.find(hashes)
                pairs, times = np.unique(text[place] * (len(own) + 1) + term, return_counts=True)
                text, term = np.divmod(pairs, len(own) + 1)
                often = np.flatnonzero(is_frequent(times, text, words))
                text = np.concatenate([text, text[often]])
                term = np.concatenate([number[0, term], number[1, term[often]]])
                order = np.argsort(text, kind="stable")
                order = order[term[order] >= 0]
                text, term = text[order], term[order]
                votes = np.zeros(n, np.int64)
                np.bitwise_or.at(votes, text, 1 << (lexicon[term] % np.uint64(LEXICONS)).astype(np.int64))
                size = np.maximum(np.diff(words.offset), 1)
                shares = [np.diff(np.concatenate([[0], np.cumsum(kind)])[words.offset]) / size
                          for kind in (_UPPER[words.data], words.data == 0x21, _MASKS[words.data])]
                for k, (share, least) in enumerate(zip(shares, (0.3, 0.01, 0.01))):
                    votes |= (share > least).astype(np.int64) << (LEXICONS + k)
                edges = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:to], batch.column(1)[row:to], pa.array(votes),
                     pa.ListArray.from_arrays(edges, pa.array(term.astype(str), pa.string()))],
                    names=["id", "known", "votes", "terms"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "known", "text").mapInArrow(
        look, f"id {kind}, known int, votes bigint, terms array<string>")


@dataclass
class LabelModel:
    """How likely documents are toxic given their votes.

    ``toxic`` and ``clean`` hold how often each voter fires on such documents.
    ``weight`` is below 1 for voters that repeat others, by ``correlation``.
    """

    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    weight: np.ndarray
    correlation: np.ndarray

    def posterior(self, votes: np.ndarray, known: np.ndarray) -> np.ndarray:
        """``votes`` has a row per case; ``known`` is a trusted label, or -1."""
        fires = np.log(self.toxic / self.clean)
        rests = np.log((1 - self.toxic) / (1 - self.clean))
        odds = np.log(self.prior / (1 - self.prior)) + np.where(votes, fires, rests) @ self.weight
        odds += np.array([-4.0, 4.0, 0.0])[known]
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_label_model(votes: np.ndarray, known: np.ndarray, count: np.ndarray, prior: float,
                    rounds: int = 60) -> LabelModel:
    """Expectation maximisation over distinct vote patterns and their counts."""
    n = votes.shape[1]
    model = LabelModel(prior, np.full(n, 0.3), np.full(n, 0.03), np.ones(n), np.eye(n))
    for step in range(rounds):
        toxic = model.posterior(votes, known) * count
        clean = count - toxic
        model.prior = float(np.clip(toxic.sum() / count.sum(), 1e-4, 0.5))
        model.toxic = (toxic @ votes + 0.3) / (toxic.sum() + 1)
        model.clean = (clean @ votes + 0.03) / (clean.sum() + 1)
        if step % 10 == 9:
            # what the label leaves unexplained is what voters share beyond it
            share = (toxic / np.maximum(count, 1))[:, None]
            rest = votes - share * model.toxic - (1 - share) * model.clean
            spread = (rest * count[:, None]).T @ rest
            scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
            model.correlation = spread / np.outer(scale, scale)
            model.weight = 1 / np.maximum(np.clip(model.correlation, 0, 1).sum(axis=0), 1)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", held_out_part: int = 2, parts: int = 4,
                   max_labelled: int = 12_000, max_training: int = 40_000,
                   threshold: float = 0.3) -> DataFrame:
    """One row per document row: id, ``held_out``, ``score``, ``predicted``.

    Labels of documents whose crc32 of the id modulo ``parts`` is
    ``held_out_part`` are never read. The lexicon comes from at most
    ``max_labelled`` labelled documents and the classifier from at most
    ``max_training`` documents, picked by hash; the label model sees the votes
    on all documents. Without any toxic label, all scores are the prior.
    """
    spark = docs.sparkSession
    ship_package(spark)
    part = lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % parts == held_out_part, F.lit(False))
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~part(id_col)) \
        .groupBy(F.col(id_col).alias("label_id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic")) \
        .orderBy(F.xxhash64("label_id")).limit(max_labelled)
    # at most max_labelled rows of two numbers
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(known), F.col("id") == F.col("label_id"), "left")
    lexicon, frequent = mine_lexicon(docs.where(F.col("toxic").isNotNull()))

    folder = new_run_dir(spark, "toxicity")
    vote(docs.withColumn("known", F.coalesce("toxic", F.lit(-1))), lexicon, frequent).write.parquet(folder)
    voted = spark.read.parquet(folder)
    # a row for each pattern of votes: at most 3 * 2 ** VOTERS
    cases = voted.groupBy("votes", "known").count().orderBy("votes", "known").toPandas()
    fired = (cases["votes"].to_numpy()[:, None] >> np.arange(VOTERS) & 1).astype(float)
    trusted, count = cases["known"].to_numpy(int), cases["count"].to_numpy(float)
    labelled = count[trusted >= 0].sum()
    prior = float(np.clip(count[trusted == 1].sum() / max(1, labelled), 0.01, 0.5))
    held_out = part("id").alias("held_out")
    if not len(lexicon):
        score = F.lit(prior)
        return voted.select(F.col("id").alias(id_col), held_out, score.alias("score"),
                            (score >= threshold).cast("int").alias("predicted"))
    model = fit_label_model(fired, trusted, count, prior)
    cases["label"] = model.posterior(fired, trusted)

    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(len(lexicon))], inputCol="inputs", outputCol="features")
    vectorizer = vectorizer.setBinary(True).setMinTF(1.0)
    inputs = vectorizer.transform(voted.withColumn("inputs", F.col("terms")))
    posterior = spark.createDataFrame(cases[["votes", "known", "label"]])
    training = inputs.where(~part("id")).orderBy(F.xxhash64("id")).limit(max_training) \
        .join(F.broadcast(posterior), ["votes", "known"]) \
        .select("features", F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("label").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (1 - F.col("label")).alias("weight")))).alias("case")) \
        .select("features", "case.*")
    folder = new_run_dir(spark, "toxicity")
    training.write.parquet(folder)
    classifier = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40) \
        .fit(spark.read.parquet(folder))
    return classifier.transform(inputs).select(
        F.col("id").alias(id_col), held_out, vector_to_array("probability")[1].alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
