"""Fuzzy line deduplication: one occurrence stays of each connected group of near-equal lines.

Lines are normalised (lower case, letters and digits only, every digit the
same) and equal ones counted as one. Lines are near-equal if their edit distance
is at most ``MOST_EDITS`` of the longer one. Only lines with a mark in common
are compared:

* Lines under ``SHORT`` characters miss no pair. If one of them is cut into one
  segment more than there may be edits, a segment is left unedited and stands at
  about the same place in the other line; the marks are all such segments.
* Longer lines have ``SAMPLES`` marks, each a run of a few characters sampled by
  min-hash, so lines that share most of their runs nearly always have one in
  common. The more edits are spread over a line, the more likely it is missed.

Marks whose other lines all differ too much in length or place are set aside
first, with no more than these numbers at hand.

Of two longer lines with a mark in common, the SimHashes of their runs of
``GRAM`` characters are compared before their texts are fetched. At most
``MOST_BITS`` of ``BITS`` may differ, which 999 of 1,000 lines with the most
edits allowed keep to.

Lines that share a mark are dealt to tiles of about ``BLOCK_LINES``, and every
tile is compared with every other one, so no task grows with a crowded mark.

A line with many possible partners is first verified against ``PARTNERS`` of
them for each mark. Those left out are verified only where their groups are
still apart, within the tiles, and only links that connect groups are returned.

Defined results: null and empty texts have no lines; lines without a letter or
digit always stay; of a group, the occurrence in the document with the smallest
id stays, and there the first; a null id comes last; rows that repeat id and
text are one document; other columns are not read.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.batches import bound_batches
from citydesk.llm.words import hash_words, mix, shingle_hashes
from citydesk.operators.components import connected_components
from citydesk.sources.tables import materialize, read_table

#: Edit distance of near-equal lines, as a share of the longer one.
MOST_EDITS = 0.1
#: Characters from which a line is too long for marks that miss nothing: their number grows with the cube of the edits.
SHORT = 50
#: Length of the sampled runs, and the lines (from, to below) that have them. Lines near a border have both kinds.
RUNS = ((8, 45, 100), (10, 90, sys.maxsize))
SAMPLES = 12
SEEDS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
#: The low bits of a mark hold the place of its run in the line.
PLACE_BITS = 20
LAST_PLACE = (1 << PLACE_BITS) - 1
#: Characters whose runs are hashed at once.
PIECE = 1 << 17
BLOCK_LINES = 2000
#: Lines of a full block by which its size is told.
COUNTED = 100
#: A SimHash: its bits, the characters of a run that votes, and the bits in which near-equal lines may differ.
BITS, GRAM, MOST_BITS = 256, 5, 98
COUNTER_BITS = BITS.bit_length() - 1
#: Votes are added up in as many counters as there are bits; every bit is the sign of their sum with these signs.
SIGNS = np.where(mix(np.arange(1, BITS * BITS + 1, dtype=np.uint64)) & np.uint64(1), 1, -1).astype(np.float32).reshape(BITS, BITS)
#: Possible partners before it that a line is paired with at once, mark by mark; more are looked at only where they can still connect groups.
PARTNERS = 2
#: Lines that one task compares, mark by mark, and the same where it verifies them too.
TASK_LINES, TASK_TEXTS = 100_000, 5000
#: Whether Spark removes the shuffle files of a query when it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Pairs that one task verifies.
TASK_PAIRS = 5000
#: Runs of three characters are counted by so many kinds before lines are compared in full.
KINDS = 512
#: For every character the one that stands for it: letters and line feeds themselves, any digit 0, all others a space.
PLAIN = np.array([ord("0") if c.isdecimal() else ord(c) if c.isalnum() or c == "\n" else ord(" ") for c in map(chr, range(sys.maxunicode + 1))], np.uint32)

LINE = "struct<no:int,key:long,size:int,marks:array<long>,simhash:binary>"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of every query go when it ends, as its rows are stored and not computed again."""
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)


def plain_lines(text: str | None) -> list[str]:
    """The lines of a text in lower case, with spaces for all but letters and digits, and 0 for every digit."""
    if not text:
        return []
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return PLAIN[codes].tobytes().decode("utf-32-le", "surrogatepass").split("\n")


def single_spaced(line: str) -> str:
    """The line with one space between its words and none around them."""
    return " ".join(line.split())


def line_keys(lines: list[str]) -> np.ndarray:
    """A hash of each line's words in their order, which tells different lines apart."""
    keys = np.zeros(len(lines), np.uint64)
    for first, words, bounds in hash_words(lines):
        sizes = np.diff(bounds)
        filled = np.flatnonzero(sizes)
        if len(filled):
            begin = bounds[:-1][filled]
            place = np.arange(len(words)) - np.repeat(begin, sizes[filled])
            keys[first + filled] = np.add.reduceat(mix(words + mix(place.astype(np.uint64))), begin)
    return keys


def _codes(lines: list[str]) -> np.ndarray:
    return np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _cut(size: int, edits: int) -> list[tuple[int, int, int]]:
    """(name, first character, length) of a line's segments, one more than the edits."""
    cuts = [i * size // (edits + 1) for i in range(edits + 2)]
    return [((edits * SHORT + size) * SHORT + i, at, end - at) for i, (at, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]


@cache
def segments(size: int) -> list[tuple[int, int, int]]:
    """(name, first character, length) of all segments that mark a short line of this size.

    They are those it is cut into itself, and the places where segments of a line not longer than it can have moved.
    """
    found = set()
    for longer in range(size, SHORT):
        edits = int(longer * MOST_EDITS)
        if 0 < edits >= longer - size:
            found.update(_cut(size, edits))
    edits = int(size * MOST_EDITS)
    for shorter in range(size - edits, size + 1) if edits else ():
        more = size - shorter
        for i, (name, at, length) in enumerate(_cut(shorter, edits)):
            # An edit moves what follows by one. At most i edits come before the segment, or else at most the rest after it.
            low, high = max(at - i, at + more - edits + i, 0), min(at + i, at + more + edits - i, size - length)
            found.update((name, place, length) for place in range(low, high + 1))
    return sorted(found)


def _segment_marks(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the line, mark) of short lines."""
    sizes = np.array([len(line) for line in lines])
    begin, codes = np.cumsum(sizes) - sizes, _codes(lines)
    hashes: dict[int, np.ndarray] = {}
    numbers, marks = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        for name, place, length in segments(size):
            if length not in hashes:
                hashes[length] = shingle_hashes(codes, length)
            numbers.append(own)
            marks.append(mix(hashes[length][begin[own] + place] + np.uint64(name)))
    return np.concatenate(numbers), np.concatenate(marks) & ~np.uint64(LAST_PLACE)


def _run_marks(lines: list[str], length: int, seeds: np.ndarray) -> np.ndarray:
    """The sampled runs of each line: for every seed the run with the smallest hash, and its place."""
    marks = np.full((len(lines), SAMPLES), np.iinfo(np.uint64).max)
    # A long line comes in pieces that overlap, so that every run is whole in one of them.
    pieces = [(i, at) for i, line in enumerate(lines) for at in range(0, len(line) - length + 1, PIECE)]
    held, size = [], 0
    for n, (i, at) in enumerate(pieces, 1):
        held.append((i, at, lines[i][at : at + PIECE + length - 1]))
        size += len(held[-1][2])
        if size < PIECE and n < len(pieces):
            continue
        number, offset, texts = zip(*held, strict=True)
        sizes = np.array([len(x) for x in texts])
        begin = np.cumsum(sizes) - sizes
        place = np.arange(size) - np.repeat(begin, sizes)
        whole = place <= np.repeat(sizes - length, sizes)
        place = np.minimum(place + np.repeat(np.array(offset), sizes), LAST_PLACE)[whole].astype(np.uint64)
        hashes = shingle_hashes(_codes(list(texts)), length)[whole[: size - length + 1]]
        runs = sizes - length + 1
        first = np.cumsum(runs) - runs
        for k, seed in enumerate(seeds):
            sampled = (hashes ^ seed) * seeds[k - 1] & ~np.uint64(LAST_PLACE) | place
            np.minimum.at(marks[:, k], np.array(number), np.minimum.reduceat(sampled, first))
        held, size = [], 0
    return marks ^ (mix(seeds) & ~np.uint64(LAST_PLACE))


def line_marks(lines: list[str]) -> list[np.ndarray]:
    """The marks of normalised lines; near-equal lines have one in common, at about the same place."""
    sizes = np.array([len(line) for line in lines], np.int64)
    short = np.flatnonzero(sizes < SHORT)
    number, marks = _segment_marks([lines[i] for i in short])
    numbers, found = [short[number]], [marks]
    for k, (length, least, below) in enumerate(RUNS):
        own = np.flatnonzero((sizes >= least) & (sizes < below))
        if len(own):
            sampled = _run_marks([lines[i] for i in own], length, SEEDS[k * SAMPLES : (k + 1) * SAMPLES])
            numbers.append(np.repeat(own, SAMPLES))
            found.append(sampled.ravel())
    if not lines:
        return []
    number = np.concatenate(numbers)
    order = np.argsort(number, kind="stable")
    bounds = np.searchsorted(number[order], np.arange(1, len(lines)))
    return np.split(np.concatenate(found)[order].view(np.int64), bounds)


def simhashes(lines: list[str]) -> np.ndarray:
    """The SimHash of every line, a row of bytes: lines that share most of their runs differ in few bits."""
    votes = np.zeros((len(lines), BITS), np.float32)
    # A long line comes in pieces that overlap, so that every run is whole in one of them.
    pieces = [(i, line[at : at + PIECE + GRAM - 1]) for i, line in enumerate(lines) for at in range(0, len(line) - GRAM + 1, PIECE)]
    block = np.cumsum([len(text) for _, text in pieces]) // PIECE
    for _, held in groupby(zip(block.tolist(), pieces, strict=True), key=itemgetter(0)):
        numbers, texts = zip(*(piece for _, piece in held), strict=True)
        piece = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        hashes = shingle_hashes(_codes(list(texts)), GRAM)
        whole = piece[: len(hashes)] == piece[GRAM - 1 :]
        hashes, piece = hashes[whole], piece[: len(hashes)][whole]
        # Each counter comes twice, for votes in favour and against.
        counter = (hashes % np.uint64(BITS) | hashes >> np.uint64(63) << np.uint64(COUNTER_BITS)).astype(np.int64)
        found = np.bincount(piece * (2 * BITS) + counter, minlength=len(texts) * 2 * BITS).reshape(-1, 2, BITS)
        line, first = np.unique(np.array(numbers), return_index=True)
        votes[line] += np.add.reduceat(found[:, 0] - found[:, 1], first)
    return np.packbits(votes @ SIGNS > 0, axis=1)


def _alike(simhash: np.ndarray, one: np.ndarray, other: np.ndarray | int, size: np.ndarray) -> np.ndarray:
    """Whether the lines with these numbers can be near-equal by their SimHashes; short ones always can."""
    apart = np.bitwise_count(simhash[one] ^ simhash[other]).sum(axis=1)
    return (apart <= MOST_BITS) | (np.minimum(size[one], size[other]) < SHORT)


def _simhash_words(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(-1, BITS // 64)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [[single_spaced(line) for line in plain_lines(text)] for text in batch["text"]]
        lines = [line for own in texts for line in own]
        found = zip(lines, line_keys(lines).view(np.int64).tolist(), line_marks(lines), simhashes(lines), strict=True)
        out = [
            [{"no": no, "key": key, "size": len(line), "marks": marks, "simhash": bits.tobytes()}
             for no, (line, key, marks, bits) in enumerate(islice(found, len(own))) if line]
            for own in texts
        ]
        yield pd.DataFrame(
            {"id": batch["id"], "text_key": batch["text_key"], "n_lines": [len(x) for x in texts], "lines": out}
        )


def _line_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            lines = plain_lines(text)
            rows += [(w["key"], single_spaced(lines[w["no"]])) for w in wanted]
        yield pd.DataFrame(rows, columns=["key", "line"])


def run_counts(lines: list[str]) -> np.ndarray:
    """How many runs of three characters of each kind every line has."""
    row = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    whole = row[:-2] == row[2:]
    kind = (shingle_hashes(_codes(lines), 3) % np.uint64(KINDS)).astype(np.int64)
    counts = np.bincount((row[:-2] * KINDS + kind)[whole], minlength=len(lines) * KINDS)
    return counts.reshape(-1, KINDS).astype(np.int32)


def may_be_near(one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether lines with these counts can be within so many edits: each edit takes at most three runs away and adds three."""
    more = one - other
    added, total = np.maximum(more, 0).sum(axis=1), more.sum(axis=1)
    return np.maximum(added, added - total) <= 3 * most


def _marks_to_compare(table: pd.DataFrame) -> pd.DataFrame:
    """(key, mark) where the next line of the block by length, and the next one by place, are no further off than near-equal ones."""
    block, size, place = table["block"].to_numpy(), table["size"].to_numpy(), table["mark"].to_numpy() & LAST_PLACE
    # The longer one of two near-equal lines has at most so many edits.
    most = size * (MOST_EDITS / (1 - MOST_EDITS)) + 1e-6
    near = np.ones(len(block), bool)
    for value in (size, place):
        order = np.lexsort((value, block))
        gap = np.where(np.diff(block[order]) == 0, np.diff(value[order]), np.inf)
        near[order] &= np.minimum(np.r_[np.inf, gap], np.r_[gap, np.inf]) <= most[order]
    return table.loc[near, ["key", "mark"]].drop_duplicates()


def _near_pairs(table: pd.DataFrame, partners: int) -> pd.DataFrame:
    """Pairs of lines of a block with like lengths and SimHashes and the mark at about the same place.

    A line is paired with ``partners`` of the lines before it; both ends of a pair left out are returned with null as
    the other line.
    """
    table = table.sort_values(["block", "key"], ignore_index=True)
    block, key, size, place, part = (table[c].to_numpy() for c in ("block", "key", "size", "place", "part"))
    simhash = _simhash_words(table["simhash"])
    met = np.zeros(len(key), np.int64)
    found, more, apart, left = [], [], 1, np.arange(len(block) - 1)
    while len(left):
        left = left[: np.searchsorted(left, len(block) - apart)]
        left = left[block[left] == block[left + apart]]
        one, other = left, left + apart
        most = np.maximum(size[one], size[other]) * MOST_EDITS
        fits = (np.abs(size[one] - size[other]) <= most) & (np.abs(place[one] - place[other]) <= most) & (part[one] != part[other])
        one, other = one[fits], other[fits]
        fits = _alike(simhash, one, other, size)
        one, other = one[fits], other[fits]
        late = met[other] >= partners
        more += [one[late], other[late]]
        one, other = one[~late], other[~late]
        met[other] += 1
        found.append(np.stack([key[one], key[other]], axis=1))
        apart += 1
    pairs = pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["a", "b"]).drop_duplicates()
    # Nullable integers: keys do not fit into the floats that null would make of them.
    pairs = pairs.astype("Int64")
    if more:
        pairs = pd.concat([pairs, pd.DataFrame({"a": key[np.unique(np.concatenate(more))], "b": pd.NA}, dtype="Int64")])
    return pairs


def _connecting_links(table: pd.DataFrame) -> pd.DataFrame:
    """Links between near-equal lines of a block whose groups nothing else in the table connects."""
    table = table.sort_values(["block", "key"], ignore_index=True)
    block, key, size, place, part, line = (table[c].to_numpy() for c in ("block", "key", "size", "place", "part", "line"))
    simhash = _simhash_words(table["simhash"])
    group = np.unique(table["line_group"], return_inverse=True)[1]
    different = table.drop_duplicates("key")
    counts, own = run_counts(different["line"].tolist()), pd.Index(different["key"]).get_indexer(key)
    bounds = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
    links = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        for at in range(begin, end - 1):
            rest = np.arange(at + 1, end)
            rest = rest[(group[rest] != group[at]) & (part[rest] != part[at])]
            most = np.maximum(size[rest], size[at]) * MOST_EDITS
            fits = (np.abs(size[rest] - size[at]) <= most) & (np.abs(place[rest] - place[at]) <= most)
            rest, most = rest[fits], most[fits]
            fits = _alike(simhash, rest, at, size)
            rest, most = rest[fits], most[fits]
            fits = may_be_near(counts[own[rest]], counts[own[at]], most)
            for other, edits in zip(rest[fits].tolist(), most[fits].tolist(), strict=True):
                if group[other] != group[at] and within_edits(line[at], line[other], int(edits)):
                    links.append((key[at], key[other]))
                    group[group == group[other]] = group[at]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def deal_blocks(lines: DataFrame, task_lines: int) -> DataFrame:
    """Every line once for each block that it is compared in, dealt to tasks.

    A block has the lines with the same mark. One with over ``BLOCK_LINES`` is cut into parts, and each pair of parts
    is a block, in which only lines of different ``part`` are left to compare.
    """
    tasks = -(-(lines.agg(F.sum(F.size("marks"))).first()[0] or 0) // task_lines) or 1
    marked = lines.select("*", F.explode("marks").alias("mark")).drop("marks")
    marked = marked.withColumn("place", F.col("mark").bitwiseAND(F.lit(LAST_PLACE)).cast("int"))
    marked = marked.withColumn("run", F.col("mark").bitwiseAND(F.lit(~LAST_PLACE)))
    # Some of the lines tell which marks are crowded. That only decides how lines are dealt; all are compared.
    every = max(BLOCK_LINES // COUNTED, 1)
    sizes = marked.filter(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).groupBy("run").agg(F.count("*").alias("held"))
    crowded = sizes.select("run", F.ceil(F.col("held") * every / BLOCK_LINES).alias("parts")).filter("parts > 1")
    crowded = materialize(crowded, "crowded-marks")
    usual = marked.join(crowded, "run", "left_anti").withColumns({"block": F.col("run"), "part": F.col("key")})
    cut = marked.join(crowded, "run").withColumn("own", F.pmod(F.xxhash64("key", "run"), F.col("parts")))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cut = cut.withColumn("block", F.xxhash64("run", F.least("own", "other"), F.greatest("own", "other")))
    cut = cut.withColumn("part", F.when(F.col("own") == F.col("other"), F.col("key")).otherwise(F.col("own")))
    dealt = usual.drop("run").unionByName(cut.drop("run", "parts", "own", "other"))
    return dealt.withColumn("task", F.pmod(F.xxhash64("block"), F.lit(tasks)))


def within_edits(one: str, other: str, most: int) -> bool:
    """Whether the edit distance of two strings is at most ``most``.

    Myers' bit-parallel distance: an integer holds a whole column of differences, one bit a character.
    """
    start = len(commonprefix([one, other]))
    one, other = one[start:][::-1], other[start:][::-1]
    end = len(commonprefix([one, other]))
    one, other = one[end:], other[end:]
    if not one or not other:
        return max(len(one), len(other)) <= most
    places: dict[str, int] = {}
    for i, c in enumerate(one):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(one)) - 1, 1 << (len(one) - 1)
    more, less, distance = every, 0, len(one)
    for left, c in zip(range(len(other) - 1, -1, -1), other, strict=True):
        same = places.get(c, 0)
        across = ((same & more) + more ^ more) | same
        up, down = less | every & ~(across | more), more & across
        distance += bool(up & last) - bool(down & last)
        if distance - left > most:
            return False
        up = up << 1 | 1
        same |= less
        more, less = (down << 1 | ~(same | up)) & every, up & same & every
    return distance <= most


def _near_equal(one: pd.Series, other: pd.Series) -> pd.Series:
    near = []
    for at in range(0, len(one), 500):
        sides = [x.iloc[at : at + 500].tolist() for x in (one, other)]
        most = [int(max(len(a), len(b)) * MOST_EDITS) for a, b in zip(*sides, strict=True)]
        likely = may_be_near(*map(run_counts, sides), np.array(most)).tolist()
        near += [may and within_edits(*x) for may, *x in zip(likely, *sides, most, strict=True)]
    return pd.Series(near, dtype=bool)


def near_equal(one: str, other: str) -> F.Column:
    """Whether two columns of lines are within ``MOST_EDITS`` of each other."""
    return F.pandas_udf(_near_equal, "boolean")(one, other)


def line_texts(keys: DataFrame, different: DataFrame, rows: DataFrame) -> DataFrame:
    """(key, line) of the lines with the given keys, read again from the documents."""
    wanted = (
        different.join(keys, "key")
        .groupBy("first.id", "first.text_key")
        .agg(F.collect_list(F.struct("key", F.col("first.no").alias("no"))).alias("wanted"))
    )
    one = rows.withColumnsRenamed({"id": "own_id", "text_key": "own_key"}).join(
        wanted, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key"))
    )
    texts = one.select("text", "wanted").mapInPandas(_line_texts, "key long, line string").dropDuplicates(["key"])
    return materialize(texts, "line-texts")


def _near_equal_pairs(pairs: DataFrame, different: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) of line keys whose texts are near-equal."""
    texts = line_texts(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), different, rows)
    tasks = -(-pairs.count() // TASK_PAIRS) or 1
    one = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a").repartition(tasks, "b")
    both = one.join(texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b")
    return materialize(both.filter(near_equal("line_a", "line_b")).select("a", "b"), "near-equal-lines")


def lines_to_compare(different: DataFrame) -> DataFrame:
    """The lines with a possible partner by length and place, with only the marks that they have in common with one."""
    dealt = deal_blocks(different.select("key", "size", "marks"), TASK_LINES).drop("part", "place")
    shared = dealt.groupBy("task").applyInPandas(_marks_to_compare, "key long, mark long")
    marks = materialize(shared, "marks-to-compare").groupBy("key").agg(F.collect_set("mark").alias("marks"))
    return materialize(different.select("key", "size", "simhash").join(marks, "key"), "lines-to-compare")


def group_lines(different: DataFrame, rows: DataFrame) -> DataFrame:
    """(key, line_group) of every line that is near-equal to another one.

    Lines with very many possible partners are first paired with a few of them. That connects nearly all of their
    group, so only pairs between groups still apart are left to verify, not all pairs of a group.
    """
    likely = lines_to_compare(different)
    near = deal_blocks(likely, TASK_LINES).drop("mark")
    near = near.groupBy("task").applyInPandas(lambda t: _near_pairs(t, PARTNERS), "a long, b long")
    found = materialize(near.distinct(), "near-lines")
    links = _near_equal_pairs(found.filter("b IS NOT NULL"), different, rows)
    groups = connected_components(links).withColumnsRenamed({"node": "key", "component": "line_group"})
    unfinished = found.filter("b IS NULL").select(F.col("a").alias("key"))
    if unfinished.isEmpty():
        return groups
    apart = likely.join(line_texts(unfinished, different, rows), "key").join(groups, "key", "left")
    apart = materialize(apart.withColumn("line_group", F.coalesce("line_group", "key")), "unfinished-lines")
    rest = deal_blocks(apart, TASK_TEXTS).drop("mark").groupBy("task").applyInPandas(lambda t: _connecting_links(t), "a long, b long")
    links = links.unionByName(materialize(rest, "near-equal-lines"))
    return connected_components(links).withColumnsRenamed({"node": "key", "component": "line_group"})


def find_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, text_key, n_lines and removed (numbers from 0 of the lines that go) of every document."""
    bound_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scanned = rows.mapInPandas(_scan, f"id {kind}, text_key long, n_lines long, lines array<{LINE}>")
    with shuffles_removed(docs.sparkSession):
        scanned = materialize(scanned, "scanned-lines")
        lines = scanned.select("id", "text_key", F.inline("lines"))
        place = F.struct(F.col("id").isNull().alias("nameless"), "id", "no", "text_key")
        marks = [F.first(c).alias(c) for c in ("size", "marks", "simhash")]
        different = materialize(lines.groupBy("key").agg(*marks, F.min(place).alias("first")), "different-lines")
        groups = group_lines(different, rows)
        named = different.join(groups, "key", "left").select("key", "first", F.coalesce("line_group", "key").alias("line_group"))
        keepers = named.groupBy("line_group").agg(F.min("first").alias("kept"))
        decided = materialize(named.join(keepers, "line_group").select("key", "kept"), "kept-lines")
    gone = (
        lines.select("key", "id", "text_key", "no", place.alias("place"))
        .join(decided, "key")
        .filter(F.col("place") != F.col("kept"))
        .groupBy("id", "text_key")
        .agg(F.array_sort(F.collect_set("no")).alias("removed"))
        .withColumnsRenamed({"id": "gone_id", "text_key": "gone_key"})
    )
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key"))
    return (
        scanned.select("id", "text_key", "n_lines")
        .distinct()
        .join(gone, same, "left")
        .select("id", "text_key", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated lines cut out of their text, all other columns unchanged."""
    found = find_repeated_lines(docs, id_col, text_col).select(
        F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.col("removed").alias("__removed")
    )
    key = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    joined = docs.join(found, docs[id_col].eqNullSafe(F.col("__id")) & (key == F.col("__key")))
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda x, i: ~F.array_contains("__removed", i))
    return joined.withColumn(text_col, F.array_join(lines, "\n")).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines and the lines that go because a near-equal one stays elsewhere."""
    found = find_repeated_lines(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_lines", F.size("removed").cast("long").alias("n_removed"), F.col("removed").alias("removed_lines")
    )
