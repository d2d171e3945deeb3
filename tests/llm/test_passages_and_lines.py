import hashlib

from citydesk.llm import decontamination, line_dedup, substring_dedup
from citydesk.llm import substring_dedup as passages

RUN = [f"p{i}" for i in range(70)]


def brute_force(rows):
    first = {}
    for key, text in sorted(rows):
        words = text.split()
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), key)
    for key, text in rows:
        words = text.split()
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < key:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield key, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def made_up_rows():
    """Invented texts that share passages in part, in full and next to different words."""
    rows = [(1, " ".join(["a", *RUN, "b"])), (2, " ".join(["c", *RUN[5:], "d", *RUN[:60]])), (3, " ".join(RUN[:49])), (4, " ".join(RUN))]
    return rows + [(10 + i, " ".join([f"x{i}", *RUN[: 50 + i % 20], f"y{i}"])) for i in range(40)] + [(99, "")]


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    want = set(brute_force(made_up_rows()))
    assert {tuple(r) for r in substring_dedup.remove_repeated_passages(docs).collect()} == want
    # The same with phrases too crowded for one task.
    monkeypatch.setattr(passages, "PHRASE_SEGMENTS", 3)
    assert {tuple(r) for r in substring_dedup.remove_repeated_passages(docs).collect()} == want


def test_nameless_and_null_documents_keep_their_words(spark):
    docs = spark.createDataFrame([(None, " ".join(RUN)), (5, " ".join(RUN)), (6, None)], "doc_id long, text string")
    assert {(r.id, r.n_words, r.n_removed) for r in substring_dedup.remove_repeated_passages(docs).collect()} == {
        (None, 70, 0), (5, 70, 0), (6, 0, 0)
    }


def test_leaks_are_found_and_dropped(spark):
    item = " ".join(f"q{i}" for i in range(30))
    items = spark.createDataFrame([(1, item), (2, item), (3, "too short"), (4, None)], "item_id int, text string")
    edited = item.replace("q29", "z")
    rows = [(1, "so " * 400 + item + " on"), (2, edited), (3, " ".join(item.split()[::2])), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, item_id int")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1), (1, 2), (2, 1), (2, 2)}
    assert {r.doc_id for r in decontamination.drop_leaking(docs, items).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_all_parts_of_the_index_share_a_python_process(spark):
    items = spark.createDataFrame([(n, " ".join(f"item{n}word{i}" for i in range(n))) for n in (6, 20, 90)], "item_id long, text string")
    docs = spark.createDataFrame([(n, f"before {r.text} after") for n, r in enumerate(items.collect())] + [(9, "none of them")], "doc_id long, text string")
    assert len(decontamination.leak_finders(items)) == 3
    kept, found = decontamination.drop_leaking(docs, items), decontamination.find_leaks(docs, items)
    for result in (kept, found):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.doc_id for r in kept.collect()] == [9]
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 6), (1, 20), (2, 90)}


def test_near_equal_lines_stay_once(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank on day 12"
    rows = [(1, f"{line}\nown"), (2, f"new\n{line.replace('12', '31').upper()}!\n---"), (3, line.replace("lazy", "hazy")), (4, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, no int")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[1] == f"{line}\nown" and got[2] == "new\n---" and got[4] is None


def test_many_variants_of_a_line_are_one_group(spark, monkeypatch):
    # Made-up lines: variants of one sentence in a random order of ids, and others of the same words that are not near-equal.
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    variants = [" ".join([*words[:i], f"other{chr(97 + i % 26)}", *words[i + 1 :]]) for i in range(60)]
    rows = [(i * 7 % 61 + 1, f"{line}\n{' '.join(words[::-1])}") for i, line in enumerate(variants)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    for partners, most in ((8, 2000), (1, 2000), (1, 20)):
        monkeypatch.setattr(line_dedup, "PARTNERS", partners)
        monkeypatch.setattr(line_dedup, "BLOCK_LINES", most)
        removed = {r.id: r.removed for r in line_dedup.find_repeated_lines(docs).collect()}
        first = min(removed)
        assert removed[first] == [] and all(x == [0, 1] for key, x in removed.items() if key != first), (partners, most)


def test_lines_that_share_one_crowded_mark_are_compared(spark, monkeypatch):
    # Made-up short lines: pairs with one letter changed, all with the same beginning.
    tails = ["".join(chr(97 + (i * k + k) % 23) for k in (1, 5, 7, 11, 13)) for i in range(60)]
    rows = [(i, f"a common start {tail}") for i, tail in enumerate(dict.fromkeys(tails))]
    lines = [r[1] for r in rows]
    rows += [(1000 + i, line[:-3] + "z" + line[-2:]) for i, line in rows]
    group = {key: key for key, _ in rows}
    for a, one in rows:
        for b, other in rows:
            if group[a] != group[b] and line_dedup.within_edits(one, other, int(max(len(one), len(other)) * line_dedup.MOST_EDITS)):
                least, most = sorted((group[a], group[b]))
                group = {k: least if g == most else g for k, g in group.items()}
    assert len(lines) > 20 and len(set(group.values())) > 1
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    for most in (2000, 10):
        monkeypatch.setattr(line_dedup, "BLOCK_LINES", most)
        kept = {r.id for r in line_dedup.find_repeated_lines(docs).collect() if not r.removed}
        assert kept == set(group.values())
