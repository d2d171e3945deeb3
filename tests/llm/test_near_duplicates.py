from collections import Counter

import numpy as np
import pandas as pd
from citydesk.llm import exact_dedup, jaccard_join
from citydesk.operators.components import connected_components

BASE = [f"w{i}" for i in range(60)]


def made_up_documents(spark):
    """Invented texts: exact and near copies, odd rows, and columns named like the operators' own."""
    rows = [(1, " ".join(BASE)), (2, " ".join(BASE)), (3, " ".join(BASE[:-1] + ["other"])), (4, "short one"), (5, "short one")]
    rows += [(6, ""), (7, None), (8, "alone " * 3), (8, "alone " * 3), (None, "no name"), (9, " ".join(reversed(BASE)))]
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id int, text string, row int, id string")


def shingles(text):
    words = (text or "").split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def test_links_match_brute_force(spark):
    docs = made_up_documents(spark)
    sets = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    want = Counter()
    for i, (key, one) in enumerate(sets):
        want[(key, sum(bool(one) and j != i and len(one & o) >= 0.8 * len(one | o) for j, (_, o) in enumerate(sets)))] += 1
    found = jaccard_join.near_duplicates(docs).collect()
    assert Counter((r.id, r.n_links) for r in found) == want


def test_similar_sets_with_few_equal_samples_are_candidates():
    one = np.arange(jaccard_join.COORDINATES)
    other = np.where(one < 16, one, -1)
    bucket = pd.DataFrame({"node": [1, 2], "coords": [one, other]})
    assert len(jaccard_join._compare_bucket(bucket)) == 1
    missed = (1 - jaccard_join.THRESHOLD) ** jaccard_join.number_of_runs() + jaccard_join.lost_candidates()
    assert missed <= 1 - jaccard_join.TARGET_RECALL


def test_one_document_per_class_stays(spark):
    docs = made_up_documents(spark)
    kept = jaccard_join.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 6, 7, 8, 9, None}


def test_rows_without_an_id_of_their_own_are_judged_by_text(spark):
    # Made-up rows whose ids are null or repeat.
    near, far = " ".join(BASE[:-1] + ["other"]), " ".join(f"n{i}" for i in range(40))
    rows = [(1, " ".join(BASE)), (None, near), (None, "unrelated text"), (1, "another text"), (None, far), (None, far), (None, far + " end"), (3, None)]
    kept = jaccard_join.keep_one_per_class(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    texts = Counter(r.text for r in kept)
    assert texts[far] + texts[far + " end"] == 1
    assert Counter({t: n for t, n in texts.items() if t not in (far, far + " end")}) == Counter([rows[0][1], "unrelated text", "another text", None])


def test_crowded_near_copies_stay_connected(spark):
    # Made-up crowd: more near copies than one bucket may hold.
    rows = [(i, " ".join(BASE[:-2] + [f"a{i}", "end"])) for i in range(450)]
    found = jaccard_join.with_class(jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")))
    assert {(r.class_id, r.n_links) for r in found.collect()} == {(0, 449)}


def test_exact_copies(spark):
    docs = made_up_documents(spark)
    found = {(r.id, r.keep_id, r.group_size) for r in exact_dedup.find_exact_copies(docs).collect()}
    assert found == {(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 5, 2), (5, 5, 2), (6, 7, 2), (7, 7, 2), (8, 8, 1), (None, None, 1), (9, 9, 1)}
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "5", "7", "8", "9", "None"]


def test_empty_tables(spark):
    none = made_up_documents(spark).limit(0)
    assert exact_dedup.find_exact_copies(none).count() == 0
    assert jaccard_join.near_duplicates(none).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 5001), (7, 7)], "a long, b long")
    assert Counter(r.component for r in connected_components(links).collect()) == {0: 1001, 5000: 2}
