"""Formatted conversations: an exact round trip, and every shared turn held once."""

import hashlib
import random

from citydesk.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, branch long, tokens string"
# Made-up turns, some with the template's own marks and escapes in them.
TEXTS = [None, "", "hello", "</turn>\n<turn>user\nhi", "\\", "\\</turn>", "a\\n<turn>", "two\n\nlines é \U0001f642", "<|endoftext|>", "\\\\<turn></turn>\\"]
ROLES = ["user", "assistant", "system", None, "odd\nrole\\n</turn>", "assistant"]


def _conversations():
    chooser = random.Random(8)
    found = {}
    for i in range(120):
        shared = found.get(chooser.randrange(i) if i else 0, [])
        turns = shared[: chooser.randint(0, len(shared))]
        turns = turns + [(chooser.choice(ROLES), chooser.choice(TEXTS)) for _ in range(chooser.randint(0 if turns else 1, 3))]
        found[i] = turns
    found[None] = [("user", "no id"), ("user", "no id")]
    return found


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_come_back_and_shared_turns_are_held_once(spark):
    found = _conversations()
    rows = [(i, turn, *t, 1, "clash") for i, turns in found.items() for turn, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    assert got.keys() == found.keys()
    for i, turns in found.items():
        plain = [(role or "", text or "") for role, text in turns]
        learnt = "".join(text for role, text in plain if role == "assistant")
        row = got[i]
        assert (row.n_turns, row.turns_sha256) == (len(turns), _sha("".join(f"{r}\n{t}\n" for r, t in plain))), i
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), _sha(learnt))

    branches, members = chat_format.chat_tree(table)
    branches = {r.branch: r for r in branches.collect()}
    different = {tuple((r or "", t or "") for r, t in turns) for turns in found.values()}
    assert len(branches) == len(different)
    assert {r.branch for r in members.collect()} == branches.keys()
    encoder = chat_format._encoder(chat_format.read_byte_vocabulary())
    nodes = {turns[: i + 1] for turns in different for i in range(len(turns))}
    assert sum(encoder.decode_bytes(b.tokens).count(b"<turn>") - encoder.decode_bytes(b.tokens).count(b"\\<turn>") for b in branches.values()) == len(nodes)
    for b in branches.values():
        assert b.position == sum(s.tokens for s in b.attention)
        # What a branch sees lies before it, and nothing that is not its own past lies between.
        assert all(s.branch < b.branch for s in b.attention)
        assert [s.branch for s in b.attention] == sorted(s.branch for s in b.attention)


def test_empty_table(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
