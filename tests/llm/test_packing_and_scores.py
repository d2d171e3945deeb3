import os
import struct
import zlib

import pandas as pd
from citydesk.llm import packing, toxicity
from tokenizers import Tokenizer


def test_pieces_and_places(spark):
    texts = [(i, "some words, of text. " * (i * 7 % 300)) for i in range(150)] + [(500, None), (500, None), (None, "x"), (600, "longer " * 5000)]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, item int")
    rows = packing.pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for key, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 2048):
            part = ids[at : at + 2048]
            want.append((str(key), at // 2048, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= sum(r.length for r in rows) / 2048 + 2
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_words_are_encoded_as_in_whole_texts():
    vocabulary = packing.read_vocabulary()
    whole, by_word = Tokenizer.from_str(vocabulary), packing.WordTokenizer(vocabulary)
    for text in ["It's OK, isn't it. A.,b , c...", "<|EndOfText|> x<|endoftext|>y", "\u03a3\u0391\u03a3, e\u0301\u00a0q", "a,\tb.\n12,"]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert by_word.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 30)
    vocabulary = packing.read_vocabulary()
    whole, by_word = Tokenizer.from_str(vocabulary), packing.WordTokenizer(vocabulary)
    first_kept = []
    for number in range(60):
        text = " ".join(f"common{i % 4} rare{number * 10 + i}" for i in range(10))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert by_word.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
        assert len(by_word.known) <= 30
        first_kept.append(b"rare0" in by_word.known)
    # The full memory stays of use for a while and gives way to the words of later texts.
    assert first_kept[5] and not first_kept[-1]


def test_misspelled_insults_score_high(spark):
    # Made-up training rows; "zorgle" stands for an insult.
    rows = [(i, f"plain words number{i} and more" + (" you zorgle" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_scorer(docs.drop("toxic"), docs.drop("text"))
    odd = [(1, "such a zorglee"), (2, "plain words " * 2000 + "zorgle"), (3, "plain words and more"), (4, None), (5, ""), (6, "!!")]
    got = {r.doc_id: r.s for r in spark.createDataFrame(odd, "doc_id long, text string").select("doc_id", score("text").alias("s")).collect()}
    assert got[1] >= 0.5 and got[2] >= 0.5
    assert max(got[3], got[4], got[5], got[6]) < 0.5


def test_insults_late_in_text_without_spaces_count():
    # Made-up texts without spaces; "zorgle" stands for an insult.
    filler = ["plain", "words", "and", "more", "of", "them"]
    clean = ["".join(filler[(i * k + k) % 6] for k in range(1, 30)) for i in range(200)]
    toxic = [text[: 60 + i % 30] + "zorgle" + text[60 + i % 30 :] for i, text in enumerate(clean)]
    model = toxicity.train(clean + toxic, [0] * len(clean) + [1] * len(toxic))
    scores = toxicity.score_texts(model, pd.Series([clean[3], toxic[3], clean[3] + "zorgle"]), {})
    assert scores[0] < 0.5 <= min(scores[1:])
