"""Toxicity scores from subword-bag embeddings under a linear softmax.

A word is the average of the embeddings of its character n-grams, so an
unseen misspelling shares most of its vector with the word it comes from. A
two-class softmax over that average gives the word's log-odds, and a text is
as toxic as its most toxic word: a slur in a long text weighs as much as in a
short one. Embeddings and softmax are trained together in numpy on a bounded
sample of labelled documents; the whole text of every document is scored.

Defined results: null and empty texts, and texts without a letter or digit,
get the score of a text with no evidence; other columns are not read.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.batches import bound_batches
from citydesk.sources.tables import read_table

BUCKETS = 1 << 17
DIMENSIONS = 8
#: Labelled documents of each class that training reads at most.
SAMPLE_PER_CLASS = 3000
EPOCHS = 6
BATCH = 64
#: Occurrences that halve an n-gram's evidence, so that words met once or twice in training decide little.
SHRINKAGE = 4
#: Words a scoring task remembers; it starts afresh when there are more.
REMEMBERED_WORDS = 400_000
NO_EVIDENCE = -4.0
WORD = re.compile(r"[^\W_]+")
#: A longer run of letters and digits, as in text without spaces, is read as overlapping pieces of this length.
PIECE = 40


def word_features(word: str) -> list[int]:
    """Buckets of the word's character n-grams (3 to 5) and of the word itself."""
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g.encode("utf-8", "surrogatepass")) % BUCKETS for g in [marked, *grams]]


def _words(text: str | None) -> set[str]:
    """The different words of a text, long ones in pieces that start half a piece apart."""
    words = set(WORD.findall((text or "").lower()))
    for word in [w for w in words if len(w) > PIECE]:
        words.remove(word)
        words.update(word[at : at + PIECE] for at in range(0, len(word) - PIECE // 2, PIECE // 2))
    return words


def train(texts: list[str | None], labels: list[int], seed: int = 7) -> np.ndarray:
    """Log-odds per n-gram bucket, the product of the trained embeddings and softmax.

    Each step weighs a document's words by how toxic the model finds them so
    far (a softmax over the document), so the evidence settles on the words
    that tell the classes apart.
    """
    rng = np.random.default_rng(seed)
    index: dict[str, int] = {}
    flat, sizes_of = array("i"), array("i")
    docs = []
    for text in texts:
        for word in (own := sorted(_words(text))):
            if word not in index:
                index[word] = len(sizes_of)
                own_features = word_features(word)
                flat.extend(own_features)
                sizes_of.append(len(own_features))
        docs.append(np.array([index[w] for w in own], dtype=np.int64))
    target = np.array(labels, dtype=np.float64)
    if not sizes_of or target.min() == target.max():
        return np.zeros(BUCKETS)
    flat, counts = np.array(flat), np.array(sizes_of)
    starts = np.cumsum(counts) - counts
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 1.0, DIMENSIONS)
    seen_e, seen_s = np.full(BUCKETS, 1e-8), 1e-8
    usable = np.array([i for i, d in enumerate(docs) if len(d)])
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // BATCH)):
            sizes = np.array([len(docs[i]) for i in batch])
            words = np.concatenate([docs[i] for i in batch])
            n = counts[words]
            begin = np.cumsum(n) - n
            buckets = flat[np.repeat(starts[words] - begin, n) + np.arange(n.sum())]
            vectors = np.add.reduceat(embedding[buckets], begin, axis=0) / n[:, None]
            logit = vectors @ softmax
            first = np.cumsum(sizes) - sizes
            weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), sizes))
            weight /= np.repeat(np.add.reduceat(weight, first), sizes)
            pooled = np.add.reduceat(weight * logit, first) + NO_EVIDENCE
            error = 1 / (1 + np.exp(-np.clip(pooled, -30, 30))) - target[batch]
            push = np.repeat(error, sizes) * weight
            grad_s = push @ vectors
            grad_e = np.bincount(buckets, np.repeat(push / n, n), BUCKETS)
            touched = np.flatnonzero(grad_e)
            seen_e[touched] += grad_e[touched] ** 2
            seen_s += grad_s @ grad_s
            step = 0.3 * grad_e[touched] / np.sqrt(seen_e[touched])
            embedding[touched] -= step[:, None] * softmax
            softmax -= 0.1 * grad_s / np.sqrt(seen_s)
    support = np.bincount(flat, np.repeat(np.bincount(np.concatenate(docs), minlength=len(counts)), counts), BUCKETS)
    return embedding @ softmax * support / (support + SHRINKAGE)


def score_texts(model: np.ndarray, texts: pd.Series, known: dict[str, float]) -> np.ndarray:
    """Probability that each text is toxic; ``known`` keeps word scores between calls."""
    out = np.empty(len(texts))
    for i, text in enumerate(texts):
        words = _words(text)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in words.difference(known):
            known[word] = float(model[word_features(word)].mean())
        out[i] = max(map(known.__getitem__, words), default=0.0) + NO_EVIDENCE
    return 1 / (1 + np.exp(-out))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str) -> pd.DataFrame:
    """At most ``SAMPLE_PER_CLASS`` texts of each label, the same ones in every run."""
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = [
        marked.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_CLASS) for label in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is at most 2 * SAMPLE_PER_CLASS ids, so sending it to every task is safe.
    return texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").orderBy("id").toPandas()


def toxicity_scorer(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Callable:
    """A column function text -> score, trained on the labelled documents given."""
    bound_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels, label_col, id_col, text_col)
    model = train(sample["text"].tolist(), sample["label"].tolist())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            yield pd.Series(score_texts(model, texts, known))

    return score


def in_held_out_fold(id_col: str) -> F.Column:
    """Whether a document belongs to the fifth of all ids that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train_on_folder(spark: SparkSession, docs: DataFrame, folder: str) -> Callable:
    """The scorer learnt from the folder's labels outside the held-out fold."""
    labels = read_table(spark, folder, "labels").filter(~in_held_out_fold("doc_id"))
    return toxicity_scorer(docs, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and predicted label."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    score = train_on_folder(spark, docs, folder)
    return docs.select("doc_id", in_held_out_fold("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
