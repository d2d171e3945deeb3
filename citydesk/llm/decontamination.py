"""Benchmark leaks: every passage of every document queries an index of the test items.

The items are held in a BM25 inverted index with the postings in blocks and
the highest score of each term per block. A passage is dropped as
soon as its terms' highest scores in each block cannot reach the threshold of an
item there; for the blocks left, all items above their threshold are retrieved
and verified: at least ``OVERLAP`` of the item's
five-word shingles, over its question and answer half together, stand in the
passage.

An item's threshold is its own full score without its highest-scoring words,
as many as a passage may lack and still hold ``OVERLAP`` of the shingles. So
pruning never loses a leak. Passages overlap by half and are twice as long as
the longest item they are compared with, so an item always lies whole in one.

The items are indexed in parts of bounded size, each compared with all
documents in turn, so a benchmark of any size works.

Defined results: null and empty texts hold no leak; null items and items of
fewer than five words are not searched for; a repeated item is reported under
each of its ids; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.batches import bound_batches
from citydesk.llm.words import hash_words, shingle_hashes
from citydesk.sources.tables import read_table

SHINGLE_WORDS = 5
OVERLAP = 0.8
K1, B = 1.2, 0.75
#: Blocks of a part's postings, at most, and the fewest items in one.
BLOCKS, BLOCK_ITEMS = 64, 2
#: Words of all the items in one part of the index, at most (an item longer than that is a part of its own).
PART_WORDS = 200_000
#: Chunks whose bounds are summed at a time.
STEP = 2048


class ItemIndex:
    """BM25 postings of a bounded set of items, in blocks with their highest scores."""

    def __init__(self, ids: list, texts: list[str]):
        words = [w[a:b] for _, w, c in hash_words(texts) for a, b in zip(c[:-1], c[1:], strict=True)]
        self.ids = ids
        self.longest = max(map(len, words))
        self.shingles = [shingle_hashes(w, SHINGLE_WORDS) for w in words]
        sizes = np.array([len(w) for w in words])
        item = np.repeat(np.arange(len(words)), sizes)
        self.terms, term = np.unique(np.concatenate(words), return_inverse=True)
        posting, count = np.unique(term * len(words) + item, return_counts=True)
        term, self.item = posting // len(words), posting % len(words)
        holders = np.bincount(term)
        idf = np.log(1 + (len(words) - holders + 0.5) / (holders + 0.5))
        damp = K1 * (1 - B + B * sizes[self.item] / sizes.mean())
        self.score = idf[term] * count * (K1 + 1) / (count + damp)
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.threshold = np.empty(len(words))
        order = np.lexsort((-self.score, self.item))
        bounds = np.searchsorted(self.item[order], np.arange(len(words) + 1))
        for i, shingles in enumerate(self.shingles):
            lacking = math.floor((1 - OVERLAP) * len(shingles) + 1e-9)
            self.threshold[i] = self.score[order[bounds[i] + lacking : bounds[i + 1]]].sum() - 1e-9
        self.block_items = max(BLOCK_ITEMS, -(-len(words) // BLOCKS))
        starts = np.arange(0, len(words), self.block_items)
        self.block_threshold = np.minimum.reduceat(self.threshold, starts).astype(np.float32) - np.float32(1e-3)
        self.highest = np.zeros((len(self.terms), len(starts)), dtype=np.float32)
        np.maximum.at(self.highest, (term, self.item // self.block_items), self.score.astype(np.float32))

    def candidates(self, terms: np.ndarray, open_blocks: np.ndarray) -> np.ndarray:
        """Items of the open blocks whose score for a passage with these (different) terms reaches their threshold."""
        postings = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        postings = postings[open_blocks[self.item[postings] // self.block_items]]
        score = np.bincount(self.item[postings], self.score[postings], len(self.threshold))
        return np.flatnonzero((score >= self.threshold) & (score > 0))

    def search(self, words: np.ndarray, bounds: np.ndarray) -> dict[int, dict[int, tuple[float, float, float]]]:
        """Leaked items of each text of a group: text -> item -> overlap in all, of the question and of the answer."""
        # Chunks of a text are as long as the longest item; a passage is two chunks in a row.
        sizes = np.diff(bounds)
        chunks = -(-sizes // self.longest)
        chunk_first = np.cumsum(chunks) - chunks
        text = np.repeat(np.arange(len(sizes)), sizes)
        chunk = chunk_first[text] + (np.arange(len(words)) - bounds[text]) // self.longest
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[term] == words
        pairs = np.unique(chunk[known] * len(self.terms) + term[known])
        chunk, term = pairs // len(self.terms), pairs % len(self.terms)
        bound = np.zeros((int(chunks.sum()) + 1, len(self.block_threshold)), dtype=np.float32)
        begin = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]][: len(chunk)])
        for at in range(0, len(begin), STEP):
            rows = begin[at : at + STEP]
            end = begin[at + STEP] if at + STEP < len(begin) else len(chunk)
            bound[chunk[rows]] = np.add.reduceat(self.highest[term[rows[0] : end]], rows - rows[0], axis=0)
        open_blocks = bound[:-1] + bound[1:] >= self.block_threshold
        promising = np.flatnonzero(open_blocks.any(axis=1))
        found: dict[int, dict[int, tuple[float, float, float]]] = {}
        owner = np.searchsorted(chunk_first + chunks, promising, side="right")
        lo, hi = np.searchsorted(chunk, promising), np.searchsorted(chunk, promising + 2)
        for at, i, a, b in zip(promising, owner, lo, hi, strict=True):
            if at + 1 == chunk_first[i] + chunks[i]:
                b = np.searchsorted(chunk, at + 1)
            if a == b:
                continue
            items = self.candidates(np.unique(term[a:b]), open_blocks[at])
            if not len(items):
                continue
            start = bounds[i] + (at - chunk_first[i]) * self.longest
            passage = words[start : min(start + 2 * self.longest, bounds[i + 1])]
            shingles = shingle_hashes(passage, SHINGLE_WORDS)
            for item in items:
                there = np.isin(self.shingles[item], shingles)
                if there.mean() >= OVERLAP - 1e-9:
                    half = (len(there) + 1) // 2
                    leak = (float(there.mean()), float(there[:half].mean()), float(there[half:].mean() if half < len(there) else 1))
                    known = found.setdefault(int(i), {})
                    known[int(item)] = max(leak, known.get(int(item), leak))
        return found


def index_parts(items: DataFrame, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    """The index in parts of similar item length, each of at most ``PART_WORDS`` words."""
    words = F.size(F.regexp_extract_all(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), words.alias("n")).filter(
        (F.col("n") >= SHINGLE_WORDS) & F.col("id").isNotNull()
    )
    rows = rows.withColumn("length_class", F.floor(F.log2("n")))
    totals = rows.groupBy("length_class").agg(F.sum("n").alias("words")).orderBy("length_class").collect()
    for length_class, total in totals:
        parts = -(-total // PART_WORDS)
        own = rows.filter(F.col("length_class") == length_class)
        for part in range(parts):
            held = own.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("n", "id").collect()
            if held:
                yield ItemIndex([r["id"] for r in held], [r["text"] for r in held])


def leak_finder(index: ItemIndex, id_type: str) -> Callable:
    """A column function text -> leaked items of one part of the index."""
    result = f"array<struct<item_id:{id_type},overlap:double,question_overlap:double,answer_overlap:double>>"

    # Not over an iterator of batches: functions of that kind get a Python process each, one for every part of the index.
    @F.pandas_udf(result)
    def leaks(texts: pd.Series) -> pd.Series:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, words, bounds in hash_words(texts.tolist()):
            if not len(words):
                continue
            for i, items in index.search(words, bounds).items():
                out[first + i] = [
                    {"item_id": index.ids[k], "overlap": v[0], "question_overlap": v[1], "answer_overlap": v[2]}
                    for k, v in sorted(items.items())
                ]
        return pd.Series(out)

    return leaks


def leak_finders(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[Callable]:
    """One column function per part of the index."""
    bound_batches(items.sparkSession)
    kind = items.schema[id_col].dataType.simpleString()
    return [leak_finder(part, kind) for part in index_parts(items, id_col, text_col)]


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and test item that it holds, with the share of the item's shingles found."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = [leaks("text") for leaks in leak_finders(items)]
    if not found:
        kind = items.schema["item_id"].dataType.simpleString()
        found = [F.lit(None).cast(f"array<struct<item_id:{kind},overlap:double,question_overlap:double,answer_overlap:double>>")]
    return rows.select("doc_id", F.inline(F.flatten(F.array(*found))))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaking(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no test item, all columns unchanged."""
    for leaks in leak_finders(items):
        docs = docs.filter(F.size(leaks(text_col)) == 0)
    return docs
