"""Aligned tokens against a comparison of every A token with every B token."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from citydesk.llm import token_alignment
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def _intervals(text, vocabularies):
    """(id, first byte, end byte) of all tokens of both vocabularies, or two empty lists."""
    a, b = vocabularies
    byte_of = token_alignment._byte_of_character()
    in_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    in_b = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        in_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (in_a, in_b)):
        return [], []
    out = []
    for side in (in_a, in_b):
        at, found = 0, []
        for i, token in side:
            found.append((i, at, at + len(token)))
            at += len(token)
        out.append(found)
    return out


def _expected(texts, vocabularies):
    aligned = [_intervals(text or "", vocabularies) for text in texts]
    links = [[(i, j) for i, s, e in a for j, t, u in b if s < u and t < e] for a, b in aligned]
    count = Counter(link for found in links for link in found)
    highest = Counter()
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    rows = []
    for (a, b), found in zip(aligned, links, strict=True):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = []
        for low, high in zip([0, *cuts], cuts, strict=False):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)))
        best = sum(count[link] == highest[link[1]] for link in found)
        rows.append((len(a), len(b), len(cuts), len(found), best, sum(count[link] for link in found), ";".join(groups)))
    return rows


def _results(docs):
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    return sorted((str(r.doc_id), *(r[c] for c in columns)) for r in token_alignment.align_tokens(docs).collect())


def test_alignment_matches_all_overlaps(spark, vocabularies):
    # Made-up texts: odd white space, special tokens as plain text, bytes without a piece, the piece vocabulary's own space mark.
    chooser = random.Random(5)
    texts = [None, "", "a", " ", "  two  spaces ", "\n\n x\n y", "<s> <0x41> <|endoftext|>", "▁mark", "a▁b", "漢字 \U0001f642 é", "x　 \xa0 y\x00\x1c z", "again the same words", "again the same words"]
    texts += ["".join(chooser.choices("ab'st \n\t1.!<é漢　\U0001f642", k=chooser.randint(1, 30))) for _ in range(60)]
    rows = [(None if i == 3 else i // 2, text, "clash", 1, 2) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string, pair int, id int").repartition(3)  # several runs
    want = _expected(texts, vocabularies)
    assert _results(docs) == sorted((str(r[0]), *w) for r, w in zip(rows, want, strict=True))
    assert _results(docs.limit(0)) == []


def test_long_texts_are_encoded_in_parts(vocabularies, monkeypatch):
    text = " ".join(f"word{i}\n  and 　 more," for i in range(300)) + "unbroken" * 50
    pair = token_alignment.TokenizerPair(*token_alignment.read_vocabularies())
    monkeypatch.setattr(token_alignment, "PART_CHARS", 64)
    parts = pair.encode(text)
    assert len(parts) > 50
    a, b = vocabularies
    assert [i for x, _ in parts for i in x] == a.encode(" " + text, add_special_tokens=False).ids
    assert [i for _, x in parts for i in x] == b.encode(text)
