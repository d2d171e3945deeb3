"""Near-duplicate documents: a Jaccard join on five-word shingles by chosen paths.

Every text becomes the set of hashes of its five-word shingles (a shorter
text is one shingle) and a sketch of ``COORDINATES`` shared-shingle samples
(min-hashes). One run of the join splits all sets on the shingle sampled at
one coordinate; a bucket that is still large is split again on further
coordinates, and a small one is compared by brute force. Before a large bucket
is split, its members are compared with one pivot: those close to it are
linked there and leave, so a crowd of near copies shrinks at once instead of
being compared pair by pair. Runs repeat until two sets at the threshold meet
with at least ``TARGET_RECALL``.

These candidate links only say which documents belong together. The exact
similarities are then computed within each connected group of candidates, from
the whole sets, in blocks of bounded size. Tasks return link counts and a
spanning forest, never all pairs.

Defined results: null and empty texts have no shingles and no links; texts
with the same shingles are fully similar; a repeated row counts as a document
of its own; a null id is treated like any other; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.batches import bound_batches
from citydesk.llm.words import hash_words, mix, shingle_hashes
from citydesk.operators.components import connected_components
from citydesk.sources.tables import materialize, read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
COORDINATES = 32
TARGET_RECALL = 0.9999
#: Sets that one task compares by brute force at a time.
SMALL_BUCKET = 200
#: Share of equal coordinates that makes two sets of a small bucket candidates.
CANDIDATE = 0.45
#: The same for a set and the pivot of a large bucket, and the share from which the set leaves the bucket: whatever is
#: similar to it is then a candidate of the pivot too (distances add up at most), so the two stay connected.
CLOSE = 0.75
PIVOT_CANDIDATE = CANDIDATE + CLOSE - 1
#: Sets per side of a block of exact comparisons.
BLOCK = 1000
#: Shingles compared at a time within a block.
COLUMNS = 4096
SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def lost_candidates(threshold: float = THRESHOLD) -> float:
    """Share of pairs at the threshold that meet but have too few equal coordinates to become candidates."""
    few = range(math.ceil(CANDIDATE * COORDINATES))
    return sum(math.comb(COORDINATES, k) * threshold**k * (1 - threshold) ** (COORDINATES - k) for k in few)


def number_of_runs(threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> int:
    """Runs after which two sets at the threshold have met and become candidates with the wanted probability."""
    return math.ceil(math.log(1 - recall - lost_candidates(threshold)) / math.log(1 - threshold))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted different 32-bit shingle hashes of a text's words."""
    size = min(SHINGLE_WORDS, len(words))
    hashes = shingle_hashes(words, size) if size else np.empty(0, np.uint64)
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, words, bounds in hash_words(batch["text"].tolist()):
            sets = [shingle_set(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            sizes = np.array([len(s) for s in sets])
            keys = np.zeros((len(sets), 2), dtype=np.uint64)
            coords = np.zeros((len(sets), COORDINATES), dtype=np.int64)
            if filled := np.flatnonzero(sizes).tolist():
                flat = mix(np.concatenate(sets).astype(np.uint64))
                begin = np.cumsum(sizes[filled]) - sizes[filled]
                keys[filled, 0] = np.add.reduceat(flat, begin)
                keys[filled, 1] = np.add.reduceat(mix(flat ^ SEEDS[0]), begin)
                for k, seed in enumerate(SEEDS):
                    sampled = np.minimum.reduceat((flat ^ seed) * SEEDS[-1 - k], begin)
                    coords[filled, k] = (sampled >> np.uint64(33)).astype(np.int64)
            yield pd.DataFrame(
                {
                    "id": batch["id"].iloc[first : first + len(sets)].to_numpy(),
                    "text_key": batch["text_key"].iloc[first : first + len(sets)].to_numpy(),
                    "n_shingles": sizes,
                    "key_a": keys[:, 0].view(np.int64),
                    "key_b": keys[:, 1].view(np.int64),
                    "coords": list(coords.astype(np.int32)),
                    "shingles": [s.tobytes() for s in sets],
                }
            )


def sketch_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shingle set, its 128-bit key and its sketch for every row, with a row number of its own."""
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    schema = f"id {kind}, text_key long, n_shingles long, key_a long, key_b long, coords array<int>, shingles binary"
    sketched = rows.mapInPandas(_sketches, schema).withColumn("row", F.monotonically_increasing_id())
    return materialize(sketched, "shingle-sets")


def _agreement(one: str, other: str) -> F.Column:
    same = F.zip_with(one, other, lambda a, b: (a == b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / COORDINATES


def _compare_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
    """Links of each set of a small bucket to the first earlier one that looks similar."""
    coords = np.stack(bucket["coords"].to_numpy())
    nodes = bucket["node"].to_numpy()
    alike = (coords[:, None, :] == coords[None, :, :]).mean(axis=2) >= CANDIDATE
    root = np.arange(len(nodes))
    for i in range(1, len(nodes)):
        near = np.unique(root[:i][alike[i, :i]])
        if len(near):
            root[:i][np.isin(root[:i], near)] = near[0]
            root[i] = near[0]
    linked = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})


def candidate_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets likely to reach the threshold, by repeated splitting.

    ``nodes`` has node and coords. The result is a spanning set: similar
    nodes are connected through links, but not every pair has one.
    """
    runs = number_of_runs()
    paths = [
        F.struct(F.lit(r).alias("run"), F.xxhash64(F.lit(r), F.col("coords")[r]).alias("path")) for r in range(runs)
    ]
    frontier = nodes.select("node", F.explode(F.array(*paths)).alias("at")).select("node", "at.*")
    links, depth = [], 1
    while True:
        sizes = frontier.groupBy("path").agg(F.count("*").alias("size"), F.min("node").alias("pivot"))
        shared = materialize(
            frontier.join(sizes.filter("size > 1"), "path").join(nodes.select("node", "coords"), "node"), "buckets"
        )
        small = shared.filter(F.col("size") <= SMALL_BUCKET).groupBy("path")
        links.append(materialize(small.applyInPandas(lambda b: _compare_bucket(b), "a long, b long"), "candidates"))
        large = shared.filter(F.col("size") > SMALL_BUCKET)
        if large.isEmpty():
            break
        pivots = large.filter("node = pivot").select("path", F.col("coords").alias("pivot_coords"))
        compared = materialize(
            large.join(pivots, "path").withColumn("agreement", _agreement("coords", "pivot_coords")), "buckets"
        )
        links.append(
            compared.filter((F.col("agreement") >= PIVOT_CANDIDATE) & (F.col("node") != F.col("pivot"))).select(
                F.col("node").alias("a"), F.col("pivot").alias("b")
            )
        )
        # Two further coordinates for a set without a link, so that it rarely parts from a similar one in both. One is
        # enough for a set linked to the pivot, and keeps a crowd of near copies from doubling at every level.
        steps = [(F.col("run") + runs + 2 * depth + k) % COORDINATES for k in range(2)]
        branches = [F.xxhash64("path", step, F.get("coords", step)) for step in steps]
        taken = F.when(F.col("agreement") >= PIVOT_CANDIDATE, F.array(branches[0])).otherwise(F.array(*branches))
        frontier = compared.filter(F.col("agreement") < CLOSE).select("node", "run", F.explode(taken).alias("path"))
        depth += 1
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def _similar(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which sets of one list reach the threshold with which of the other."""
    tokens = np.concatenate(left + right)
    different, place, count = np.unique(tokens, return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[place]
    sizes = np.array([len(s) for s in left + right])
    row = np.repeat(np.arange(len(sizes)), sizes)
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    n, shared = len(left), np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, [at, at + COLUMNS])
        has = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
        has[row[lo:hi], column[lo:hi] - at] = 1
        shared += has[:n] @ has[n:].T
    union = sizes[:n, None] + sizes[None, n:] - shared
    return shared >= THRESHOLD * union - 1e-3


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """Exact links between the two sides of a block: per node its links, and a spanning forest."""
    sides = [block[block["side"] == s] for s in (0, 1)]
    if not len(sides[0]):
        return pd.DataFrame({"node": [], "linked_to": [], "n_links": []}).astype("int64")
    within = not len(sides[1])
    one, two = sides[0], sides[0] if within else sides[1]
    sets = [[np.frombuffer(s, np.uint32) for s in side["shingles"]] for side in (one, two)]
    linked = _similar(*sets)
    if within:
        np.fill_diagonal(linked, False)
    nodes, others = one["node"].to_numpy(), two["node"].to_numpy()
    out = [(nodes, linked @ two["copies"].to_numpy())]
    if not within:
        out.append((others, linked.T @ one["copies"].to_numpy()))
    # Grow each tree of the forest breadth first from its first node.
    tree = {"node": [], "linked_to": []}
    both = np.concatenate([nodes, others])
    n = len(nodes)
    open_ = np.ones(len(both), dtype=bool)
    if within:
        open_[n:] = False
    for start in range(n):
        if not open_[start]:
            continue
        open_[start] = False
        queue = [start]
        while queue:
            at = queue.pop()
            near = np.zeros(len(both), dtype=bool)
            if within:
                near[:n] = linked[at]
            elif at < n:
                near[n:] = linked[at]
            else:
                near[:n] = linked[:, at - n]
            new = np.flatnonzero(near & open_)
            open_[new] = False
            queue.extend(new.tolist())
            tree["node"].extend(both[new].tolist())
            tree["linked_to"].extend([int(both[start])] * len(new))
    counts = pd.concat([pd.DataFrame({"node": a, "n_links": b}) for a, b in out])
    counts["linked_to"] = None
    forest = pd.DataFrame(tree)
    forest["n_links"] = 0
    return pd.concat([counts[counts["n_links"] > 0], forest])[["node", "linked_to", "n_links"]].astype("Int64")


def exact_links(groups: DataFrame) -> DataFrame:
    """Exact link counts and forest links within candidate groups.

    ``groups`` has node, component, copies and shingles. A group is dealt to
    blocks of about ``BLOCK`` sets, and each pair of blocks is one task's work.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "component",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
        "node",
        "copies",
        "shingles",
    )
    return met.groupBy("component", "low", "high").applyInPandas(
        lambda b: _compare_block(b), "node long, linked_to long, n_links long"
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """row, id, text_key, component and n_links of every document.

    Documents connected by links share a component; n_links counts the other
    documents whose similarity reaches the threshold.
    """
    sketches = sketch_documents(docs, id_col, text_col)
    narrow = sketches.select("row", "id", "text_key", "n_shingles", "key_a", "key_b")
    equal = (
        narrow.filter("n_shingles > 0")
        .groupBy("key_a", "key_b")
        .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    )
    equal = materialize(equal, "equal-sets")
    nodes = equal.join(sketches.select(F.col("row").alias("node"), "coords"), "node")
    candidates = materialize(connected_components(candidate_links(nodes)), "candidate-groups")
    groups = candidates.join(equal.select("node", "copies"), "node").join(
        sketches.select(F.col("row").alias("node"), "shingles"), "node"
    )
    found = materialize(exact_links(groups), "exact-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = connected_components(found.filter("linked_to is not null").select("node", "linked_to"))
    classes = (
        equal.join(joined, "node", "left")
        .join(counts, "node", "left")
        .select(
            "key_a",
            "key_b",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    linked = narrow.filter("n_shingles > 0").join(classes, ["key_a", "key_b"]).select("row", "id", "text_key", "component", "n_links")
    empty = narrow.filter("n_shingles = 0").select("row", "id", "text_key", F.col("row").alias("component"), F.lit(0).alias("n_links"))
    return linked.unionByName(empty)


def with_class(found: DataFrame) -> DataFrame:
    """Name every component after its smallest id."""
    names = found.groupBy("component").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(names, "component")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class and its number of links."""
    found = with_class(materialize(near_duplicates(read_table(spark, folder, "documents")), "near-duplicates"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_size", "n_links")


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` left when one row of each near-duplicate class stays (that with the smallest id, a null id last).

    Rows are told apart by id and text, as ids may be null or repeat.
    """
    found = materialize(near_duplicates(docs, id_col, text_col), "near-duplicates")
    place = F.struct(F.col("id").isNull().alias("nameless"), "id", "text_key", "row")
    classes = found.groupBy("component").agg(F.min(place).alias("kept"), F.count("*").alias("class_size"))
    rows = (
        found.join(classes.filter("class_size > 1"), "component")
        .groupBy(F.col("id").alias("__id"), F.col("text_key").alias("__key"))
        .agg(F.max(F.col("row") == F.col("kept.row")).alias("stays"), F.count("*").alias("copies"))
    )
    rows = materialize(rows.filter("not stays or copies > 1"), "rows-to-drop")
    same = docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_col]) == F.col("__key"))
    kept = docs.join(rows.select("__id", "__key"), same, "left_anti")
    repeated = rows.filter("stays").select("__id", "__key")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
