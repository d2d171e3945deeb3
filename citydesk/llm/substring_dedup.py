"""Repeated passages: words of a document that an earlier document already has, in runs of 50 or more.

The suffixes of all texts are partitioned by a prefix and only the deep nodes
of each partition's suffix tree matter: a node ``WINDOW`` words deep is a
passage that occurs at several places, and every occurrence outside the
document with the smallest id goes.

A suffix is filed under a short phrase of ``PHRASE_WORDS`` words, the one with
the smallest hash within its first ``WINDOW`` words. Equal passages choose the
same phrase, and neighbouring suffixes mostly share theirs, so a document
stores one segment per phrase instead of one suffix per word. Phrases that
occur in one document only are dropped at once, and equal segments are
decided together. For the rest, tasks build the subtrees of a bounded number of
segments in memory. Where one phrase has more segments than that, its prefix is
extended to the whole depth: its nodes are then rows of a distributed
aggregation, however many there are.

Defined results: null and empty texts have no words; texts under ``WINDOW``
words lose none; a repeated row (same id and text) gets the same result each
time; a document with a null id neither loses words nor makes others lose any;
other columns are not read. Ids are integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.batches import bound_batches
from citydesk.llm.words import hash_words, mix, shingle_hashes
from citydesk.sources.tables import materialize, read_table

WINDOW = 50
PHRASE_WORDS = 8
#: Segments whose subtrees one task builds at a time, on average, and the most one phrase may have there.
TASK_SEGMENTS, PHRASE_SEGMENTS = 20_000, 2_000
#: Depths at which the subtrees branch; a suffix alone in its branch is dropped.
DEPTHS = (PHRASE_WORDS, 16, 32, WINDOW)

SEGMENT = "struct<phrase:long,segment:long,start:int,windows:int>"


def segments_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, content hash, first window and number of windows of a text's segments."""
    phrases = shingle_hashes(words, PHRASE_WORDS)
    reach = WINDOW - PHRASE_WORDS + 1
    n = len(words) - WINDOW + 1
    chosen = np.lib.stride_tricks.sliding_window_view(phrases, reach).argmin(axis=1) + np.arange(n)
    start = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    windows = np.diff(np.r_[start, n])
    whole = shingle_hashes(words, WINDOW)
    content = mix(whole[start] + mix(whole[start + windows - 1]) + windows.astype(np.uint64))
    return phrases[chosen[start]].view(np.int64), content.view(np.int64), start, windows


def _kept_hash(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for first, words, bounds in hash_words(texts):
            segments = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                parts = segments_of(words[a:b]) if b - a >= WINDOW else ()
                columns = [p.tolist() for p in parts]
                segments.append(
                    [dict(zip(("phrase", "segment", "start", "windows"), row, strict=True)) for row in zip(*columns)]
                )
            own = batch.iloc[first : first + len(segments)]
            yield pd.DataFrame(
                {
                    "id": own["id"].to_numpy(),
                    "text_key": own["text_key"].to_numpy(),
                    "n_words": np.diff(bounds),
                    "words_sha256": [_kept_hash((t or "").encode("utf-8").split()) for t in own["text"]],
                    "segments": segments,
                }
            )


def _segment_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of the wanted segments of each text."""
    for batch in batches:
        rows = []
        for text, key, wanted in zip(batch["text"], batch["id"], batch["wanted"], strict=True):
            words = text.encode("utf-8").split()
            for s in wanted:
                passage = b" ".join(words[s["start"] : s["start"] + s["windows"] + WINDOW - 1]).decode("utf-8")
                rows.append((s["phrase"], s["segment"], key, passage))
        yield pd.DataFrame(rows, columns=["phrase", "segment", "first_id", "passage"])


def _suffixes(table: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all passages in a row; per suffix of at least ``WINDOW`` words its place and its passage."""
    words, at, owner, total = [], [], [], 0
    for first, hashes, bounds in hash_words(table["passage"].tolist()):
        words.append(hashes)
        n = np.diff(bounds) - WINDOW + 1
        own = np.repeat(np.arange(len(n)), n)
        at.append(total + bounds[:-1][own] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
        owner.append(first + own)
        total += len(hashes)
    return np.concatenate(words), np.concatenate(at), np.concatenate(owner)


def _earliest(table: pd.DataFrame) -> pd.DataFrame:
    """For each window of each segment, the smallest id that has it, from the subtrees of its phrases."""
    words, at, owner = _suffixes(table)
    phrase = table["phrase"].to_numpy().view(np.uint64)
    ids = table["first_id"].to_numpy()
    earliest = ids[owner]
    alive = np.arange(len(at))
    for depth in DEPTHS:
        branch = mix(phrase[owner[alive]] ^ shingle_hashes(words, depth)[at[alive]])
        _, node, members = np.unique(branch, return_inverse=True, return_counts=True)
        keep = members[node] > 1
        alive, node = alive[keep], node[keep]
    if len(alive):
        order = np.argsort(node, kind="stable")
        begin = np.flatnonzero(np.r_[True, np.diff(node[order]) > 0])
        smallest = np.minimum.reduceat(earliest[alive[order]], begin)
        earliest[alive[order]] = np.repeat(smallest, np.diff(np.r_[begin, len(order)]))
    bounds = np.searchsorted(owner, np.arange(len(table) + 1))
    return pd.DataFrame(
        {
            "phrase": table["phrase"].to_numpy(),
            "segment": table["segment"].to_numpy(),
            "earliest": [earliest[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
        }
    )


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of the segments as a row named by its node at full depth."""
    for table in batches:
        if len(table):
            words, at, owner = _suffixes(table)
            own = table.iloc[owner]
            first = np.searchsorted(owner, owner)
            yield pd.DataFrame(
                {
                    "phrase": own["phrase"].to_numpy(),
                    "segment": own["segment"].to_numpy(),
                    "first_id": own["first_id"].to_numpy(),
                    "place": np.arange(len(owner)) - first,
                    "node": shingle_hashes(words, WINDOW)[at].view(np.int64),
                }
            )


def earliest_owners(segments: DataFrame) -> DataFrame:
    """(phrase, segment, earliest): per window of each segment the smallest id that has it."""
    sizes = segments.groupBy("phrase").agg(F.count("*").alias("segments"))
    segments = materialize(segments.join(sizes, "phrase"), "segments")
    usual = segments.filter(F.col("segments") <= PHRASE_SEGMENTS)
    tasks = -(-usual.count() // TASK_SEGMENTS) or 1
    schema = "phrase long, segment long, earliest array<long>"
    trees = (
        usual.withColumn("task", F.pmod(F.xxhash64("phrase"), F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(lambda table: _earliest(table), schema)
    )
    crowded = segments.filter(F.col("segments") > PHRASE_SEGMENTS).drop("segments")
    nodes = materialize(
        crowded.mapInPandas(_nodes, "phrase long, segment long, first_id long, place int, node long"), "nodes"
    )
    smallest = nodes.groupBy("phrase", "node").agg(F.min("first_id").alias("smallest"))
    extended = (
        nodes.join(smallest, ["phrase", "node"])
        .groupBy("phrase", "segment")
        .agg(F.array_sort(F.collect_list(F.struct("place", "smallest")))["smallest"].alias("earliest"))
    )
    return trees.unionByName(extended)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        removed, hashes = [], []
        for text, windows in zip(batch["text"], batch["repeated"], strict=True):
            words = text.encode("utf-8").split()
            cover = np.zeros(len(words) + 1, dtype=np.int64)
            starts = np.concatenate(list(windows)).astype(np.int64)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + WINDOW, -1)
            gone = np.cumsum(cover[:-1]) > 0
            removed.append(int(gone.sum()))
            hashes.append(_kept_hash([words[i] for i in np.flatnonzero(~gone)]))
        yield pd.DataFrame(
            {"id": batch["id"], "text_key": batch["text_key"], "n_removed": removed, "kept_sha256": hashes}
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, n_removed and kept_sha256 (of the kept words joined by spaces) of every document."""
    bound_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    schema = f"id long, text_key long, n_words long, words_sha256 string, segments array<{SEGMENT}>"
    scanned = materialize(rows.filter("id is not null").mapInPandas(_scan, schema), "scanned-texts")
    nameless = rows.filter("id is null").mapInPandas(_scan, schema)
    segments = scanned.select("id", "text_key", F.inline("segments"))
    shared = segments.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    found = materialize(segments.join(shared.select("phrase"), "phrase"), "shared-segments")

    # One text stands for all equal segments; a phrase with a single kind of segment is decided by it.
    kinds = found.groupBy("phrase", "segment").agg(F.min(F.struct("id", "text_key", "start", "windows")).alias("first"))
    kinds = materialize(kinds.select("phrase", "segment", "first.*"), "segment-kinds")
    several = kinds.groupBy("phrase").count().filter("count > 1").select("phrase")
    wanted = (
        kinds.join(several, "phrase")
        .groupBy("id", "text_key")
        .agg(F.collect_list(F.struct("phrase", "segment", "start", "windows")).alias("wanted"))
    )
    concerned = found.select("id", "text_key").distinct()
    texts = materialize(rows.join(concerned, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"]), "texts")
    passages = texts.join(wanted, ["id", "text_key"]).mapInPandas(
        _segment_texts, "phrase long, segment long, first_id long, passage string"
    )
    owners = materialize(earliest_owners(passages), "earliest-owners")

    places = F.sequence(F.lit(0), F.col("windows") - 1)
    late = F.when(
        F.col("earliest").isNull(), F.when(F.col("first_id") < F.col("id"), places).otherwise(F.array().cast("array<int>"))
    ).otherwise(F.filter(places, lambda i: F.get("earliest", i) < F.col("id")))
    repeated = (
        found.join(kinds.select("phrase", "segment", F.col("id").alias("first_id")), ["phrase", "segment"])
        .join(owners, ["phrase", "segment"], "left")
        .select("id", "text_key", F.transform(late, lambda i: i + F.col("start")).alias("windows"))
        .filter(F.size("windows") > 0)
        .groupBy("id", "text_key")
        .agg(F.collect_set("windows").alias("repeated"))
    )
    changed = texts.join(repeated, ["id", "text_key"]).mapInPandas(
        _remove, "id long, text_key long, n_removed long, kept_sha256 string"
    )
    return (
        scanned.drop("segments")
        .join(changed, ["id", "text_key"], "left")
        .unionByName(nameless.drop("segments"), allowMissingColumns=True)
        .select(
            "id",
            "n_words",
            F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
            F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"),
        )
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document keeps when passages that an earlier document has are cut out."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
