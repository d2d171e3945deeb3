import random

import numpy as np
import pandas as pd
from citydesk.llm import line_dedup
from pyspark.sql import functions as F


def test_near_equal_lines_are_those_within_the_edits_allowed(spark):
    line = "abcdefghij" * 20
    pairs = [(line, line[edits:]) for edits in (0, 1, 2, 5, 6, 20, 21, 40)] + [("", ""), ("a", ""), ("abc", "abd"), ("é" * 10, "é" * 9 + "x")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    most = F.floor(F.greatest(F.length("a"), F.length("b")) * line_dedup.MOST_EDITS)
    got = rows.select(line_dedup.near_equal("a", "b").alias("near"), (F.levenshtein("a", "b") <= most).alias("want")).collect()
    assert [r.near for r in got] == [r.want for r in got]
    assert {r.near for r in got} == {True, False}


def edited(line, edits, rng):
    """The line with so many characters replaced, taken out or put in."""
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "x", "x" + line[at]]) + line[at + 1 :]
    return line


def meet(one, other):
    """Whether two lines have a mark in common at about the same place."""
    marks = [{(m >> line_dedup.PLACE_BITS, m & line_dedup.LAST_PLACE) for m in x.tolist()} for x in line_dedup.line_marks([one, other])]
    most = max(len(one), len(other)) * line_dedup.MOST_EDITS
    return any(a == b and abs(i - j) <= most for a, i in marks[0] for b, j in marks[1])


def test_near_equal_lines_of_every_length_meet():
    # Made-up lines of random letters.
    rng = random.Random(5)
    for size, edits, least in [(n, n // 10, 1) for n in range(10, 45)] + [(n, k, 0.98) for n in (50, 95, 150, 400) for k in (1, 2, n // 30)]:
        met = []
        while len(met) < 50:
            line = "".join(rng.choices("abcdefgh", k=size))
            other = edited(line, edits, rng)
            if line_dedup.within_edits(line, other, int(max(len(line), len(other)) * line_dedup.MOST_EDITS)):
                met.append(meet(line, other))
        assert sum(met) >= least * len(met), (size, edits)


def test_marks_of_very_long_lines_do_not_depend_on_pieces(monkeypatch):
    lines = ["one two three " * 40 + str(i) + " four" * 50 for i in range(5)] + ["", "short"]
    want = [x.tolist() for x in line_dedup.line_marks(lines)]
    bits = line_dedup.simhashes(lines).tolist()
    monkeypatch.setattr(line_dedup, "PIECE", 100)
    assert [x.tolist() for x in line_dedup.line_marks(lines)] == want
    assert line_dedup.simhashes(lines).tolist() == bits


def test_simhashes_of_near_equal_lines_are_close():
    # Made-up lines of random words, one side with the most edits allowed.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(500)]
    lines = [" ".join(rng.choices(words, k=rng.randint(10, 80))) for _ in range(2000)]
    others = [edited(line, len(line) // 10, rng) for line in lines]
    apart = np.bitwise_count(line_dedup.simhashes(lines) ^ line_dedup.simhashes(others)).sum(axis=1)
    assert np.mean(apart <= line_dedup.MOST_BITS) >= 0.995
    apart = np.bitwise_count(line_dedup.simhashes(lines) ^ line_dedup.simhashes(lines[1:] + lines[:1])).sum(axis=1)
    assert np.mean(apart <= line_dedup.MOST_BITS) <= 0.1
    assert line_dedup.simhashes([]).shape == (0, line_dedup.BITS // 8)


def test_keys_of_close_lines_stay_exact_beside_pairs_left_out():
    keys = (1 << 62) + np.arange(5)
    table = pd.DataFrame({"block": 1, "key": keys, "size": 50, "place": 0, "part": keys, "simhash": bytes(line_dedup.BITS // 8)})
    pairs = line_dedup._near_pairs(table, partners=2)
    full = pairs.dropna()
    assert set(full["a"]) | set(full["b"]) == set(keys.tolist())
    assert pairs["b"].isna().any() and len(full) == 7
    assert len(line_dedup._near_pairs(table, partners=len(keys))) == 10


def test_marks_without_a_possible_partner_are_set_aside():
    # Made-up marks: few runs, many lengths and places.
    rng = np.random.default_rng(7)
    block, place, size = rng.integers(0, 60, 300) << line_dedup.PLACE_BITS, rng.integers(0, 900, 300), rng.integers(50, 1000, 300)
    table = pd.DataFrame({"key": np.arange(300), "block": block, "size": size, "mark": block | place})
    kept = set(line_dedup._marks_to_compare(table)["key"])
    most = np.maximum(size[:, None], size) * line_dedup.MOST_EDITS
    fits = (block[:, None] == block) & (abs(size[:, None] - size) <= most) & (abs(place[:, None] - place) <= most)
    np.fill_diagonal(fits, False)
    assert set(np.flatnonzero(fits.any(axis=1))) <= kept and 0 < len(kept) < 150


def test_lines_leave_no_shuffle_files_of_stored_steps(spark):
    before = spark.conf.get(line_dedup.REMOVE_SHUFFLES)
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = files.getAllFiles().size()
    docs = spark.createDataFrame([(i, f"one line of words {i}\nanother {chr(97 + i)} line") for i in range(20)], "doc_id int, text string")
    line_dedup.find_repeated_lines(docs)
    assert files.getAllFiles().size() <= held
    assert spark.conf.get(line_dedup.REMOVE_SHUFFLES) == before
