"""Chat conversations as training sequences that share their common beginnings.

Each turn is written as ``<turn>role``, a new line, the text and ``</turn>``;
backslashes and these two marks are escaped inside texts, so no text can open or
end a turn and every conversation can be read back. Turns are encoded one by one
with a byte-level vocabulary.

Conversations that start with the same turns form a prefix tree. Sorted by their
turns, they come depth first, and each is one row, a branch: it holds the tokens
of those of its turns that no earlier branch has. ``position`` is the position id
of its first token (later ones count up), ``attention`` the stretches of earlier
branches that its tokens see besides those before them in the branch itself,
each from the start of a branch to ``tokens`` tokens. ``loss`` marks what the
assistant wrote. Branches laid end to end in their order thus hold every shared
turn once, right before what follows it.

Sharing is found on digests and lengths of turns alone; the texts move once, to
come together by conversation.

Defined results: rows of a conversation are ordered by turn number (null first),
then by a digest of their content; repeated rows are repeated turns; a null text or
role is empty; a null conversation id is a conversation too; other columns are
not read. A conversation is held by one task as a whole.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import bound_batches
from citydesk.llm.token_alignment import byte_level_encoder
from citydesk.sources.tables import materialize

OPEN, CLOSE = "<turn>", "</turn>"
END = CLOSE + "\n"
TURN = re.compile(r"<turn>((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
ASSISTANT = "assistant"

_ENCODERS: dict[str, object] = {}


def _encoder(vocabulary: str):
    if vocabulary not in _ENCODERS:
        _ENCODERS[vocabulary] = byte_level_encoder(vocabulary)[0]
    return _ENCODERS[vocabulary]


def _escaped(text: Column) -> Column:
    for mark in ("\\", OPEN, CLOSE):
        text = F.replace(text, F.lit(mark), F.lit("\\" + mark))
    return text


def _unescape_role(role: str) -> str:
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], role)


def marked_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each row's conversation and turn with its opening mark, escaped text, digest and whether the assistant wrote it."""
    role = F.coalesce(role_col, F.lit(""))
    head = F.concat(F.lit(OPEN), F.replace(_escaped(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    turns = rows.select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        head.alias("head"),
        _escaped(F.coalesce(text_col, F.lit(""))).alias("body"),
        (role == ASSISTANT).alias("learnt"),
    )
    return turns.withColumn("digest", F.substring(F.unhex(F.sha2(F.concat("head", "body"), 256)), 1, 16))


def _paths(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Each conversation's nodes in the prefix tree (digests of all turns up to one) and their numbers of tokens."""

    @F.arrow_udf("long")
    def token_count(head: pa.Array, body: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        marks = {text: len(encoder.encode_ordinary(text)) for text in [END, *head.unique().to_pylist()]}
        sizes = (len(encoder.encode_to_numpy(text, disallowed_special=())) for text in body.to_pylist())
        return pa.array([marks[h] + n + marks[END] for h, n in zip(head.to_pylist(), sizes, strict=True)], pa.int64())

    @F.arrow_udf("array<binary>")
    def chained(digests: pa.Array) -> pa.Array:
        found = []
        for turns_of_one in digests.to_pylist():
            node, path = b"", []
            for digest in turns_of_one:
                node = hashlib.blake2b(node + digest, digest_size=16).digest()
                path.append(node)
            found.append(path)
        return pa.array(found, pa.list_(pa.binary()))

    narrow = turns.select("conv", "turn", "digest", token_count("head", "body").alias("tokens"))
    grouped = narrow.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "tokens"))).alias("turns"))
    return grouped.select("conv", chained("turns.digest").alias("nodes"), F.col("turns.tokens").alias("tokens"))


def _placements(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The branch of every conversation, and each branch's place in the tree."""
    paths = materialize(paths.withColumn("leaf", F.element_at("nodes", -1)), "conversation-paths")
    different = paths.groupBy("leaf").agg(F.min("conv").alias("conv"), F.first("nodes").alias("nodes"), F.first("tokens").alias("tokens"))
    # In this order every subtree is a run of rows, and the ids rise with it.
    ordered = different.repartitionByRange("nodes").sortWithinPartitions("nodes").withColumn("branch", F.monotonically_increasing_id())
    ordered = materialize(ordered, "ordered-branches")
    nodes = ordered.select("branch", F.posexplode(F.arrays_zip("nodes", "tokens")).alias("depth", "node"))
    nodes = nodes.select("branch", "depth", "node.nodes", "node.tokens")
    owners = nodes.groupBy("nodes").agg(F.min("branch").alias("owner"))
    # The turns that a branch takes from an earlier one are always the first that the earlier one holds.
    stretches = nodes.join(owners, "nodes").groupBy("branch", "owner").agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("turns"), F.min("depth").alias("depth")
    )
    stretches = materialize(stretches, "tree-stretches")
    taken = stretches.filter("owner != branch")
    lent = taken.groupBy(F.col("owner").alias("branch")).agg(F.max("tokens").alias("lent"))
    seen = taken.groupBy("branch").agg(
        F.sum("turns").alias("first_turn"),
        F.sum("tokens").alias("position"),
        F.sort_array(F.collect_list(F.struct("depth", F.col("owner").alias("branch"), "tokens"))).alias("attention"),
    )
    places = ordered.select("branch", "conv", "leaf").join(seen, "branch", "left").join(lent, "branch", "left")
    places = places.select(
        "branch",
        "conv",
        F.coalesce("first_turn", F.lit(0)).cast("int").alias("first_turn"),
        F.coalesce("position", F.lit(0)).alias("position"),
        F.transform(F.coalesce("attention", F.array()), lambda x: F.struct(x["branch"].alias("branch"), x["tokens"].alias("tokens"))).alias("attention"),
        F.coalesce("lent", F.lit(0)).cast("int").alias("lent"),
    )
    members = paths.select("conv", "leaf").join(ordered.select("leaf", "branch"), "leaf").select("conv", "branch")
    return members, places


def chat_tree(rows: DataFrame, vocabulary: str | None = None, **columns: str) -> tuple[DataFrame, DataFrame]:
    """The conversations' prefix tree: its branches, and the branch that each conversation ends in.

    A branch has ``branch`` (rising depth first), ``position``, ``attention``
    (``branch``, ``tokens``), ``tokens``, ``loss`` (first token and end of each
    stretch that the assistant wrote) and ``lent`` (how many of its first
    tokens later branches see).
    """
    bound_batches(rows.sparkSession)
    vocabulary = vocabulary or read_byte_vocabulary()

    @F.arrow_udf("struct<tokens: array<int>, loss: array<int>>")
    def encoded(turns: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        found = []
        for own in turns.to_pylist():
            tokens, loss = [], []
            for turn in own:
                tokens += encoder.encode_ordinary(turn["head"])
                first = len(tokens)
                tokens += encoder.encode_ordinary(turn["body"])
                if turn["learnt"]:
                    loss += [first, len(tokens)]
                tokens += encoder.encode_ordinary(END)
            found.append({"tokens": tokens, "loss": loss})
        return pa.array(found, pa.struct([("tokens", pa.list_(pa.int32())), ("loss", pa.list_(pa.int32()))]))

    turns = marked_turns(rows, **columns)
    members, places = _placements(_paths(turns, vocabulary))
    members = materialize(members, "branch-members")
    places = materialize(places, "branch-places")
    whole = turns.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "head", "body", "learnt"))).alias("turns"))
    joined = whole.join(places, whole["conv"].eqNullSafe(places["conv"])).drop("conv")
    own = F.expr("slice(turns, first_turn + 1, greatest(size(turns) - first_turn, 0))")
    built = joined.withColumn("own", encoded(own))
    return built.select("branch", "position", "attention", "own.tokens", "own.loss", "lent"), members


def read_conversations(branches: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each branch's whole conversation, read back from the tokens that it holds and sees.

    Returns ``branch``, ``turns`` (``role``, ``text``), ``learnt`` (all text that
    the loss covers) and ``formatted_chars``.
    """
    vocabulary = vocabulary or read_byte_vocabulary()

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, learnt: string, formatted_chars: long>")
    def read(earlier: pa.Array, tokens: pa.Array, loss: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        found = []
        for before, own, own_loss in zip(earlier.to_pylist(), tokens.to_pylist(), loss.to_pylist(), strict=True):
            text, learnt = b"", []
            for ids, spans in [*((x["tokens"], x["loss"]) for x in before or ()), (own, own_loss)]:
                text += encoder.decode_bytes(ids)
                learnt += [encoder.decode_bytes(ids[a:b]).decode() for a, b in _pairs(spans) if b <= len(ids)]
            formatted = text.decode()
            turns = [{"role": _unescape_role(m[1]), "text": ESCAPED.sub(r"\1", m[2])} for m in TURN.finditer(formatted)]
            found.append({"turns": turns, "learnt": "".join(ESCAPED.sub(r"\1", x) for x in learnt), "formatted_chars": len(formatted)})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(found, pa.struct([("turns", pa.list_(turn)), ("learnt", pa.string()), ("formatted_chars", pa.int64())]))

    lent = branches.filter("lent > 0").select(F.col("branch").alias("lender"), F.slice("tokens", 1, F.col("lent")).alias("held"), "loss")
    seen = branches.select("branch", F.posexplode("attention").alias("place", "stretch"))
    seen = seen.select("branch", "place", F.col("stretch.branch").alias("lender"), F.col("stretch.tokens").cast("int").alias("length"))
    pieces = seen.join(lent, "lender").select(
        "branch", F.struct("place", F.slice("held", 1, F.col("length")).alias("tokens"), "loss").alias("piece")
    )
    earlier = pieces.groupBy("branch").agg(F.sort_array(F.collect_list("piece")).alias("earlier"))
    joined = branches.select("branch", "tokens", "loss").join(earlier, "branch", "left")
    return joined.select("branch", read("earlier", "tokens", "loss").alias("found")).select("branch", "found.*")


def _pairs(spans: list[int]) -> Iterator[tuple[int, int]]:
    return zip(spans[::2], spans[1::2], strict=True)


def read_byte_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text; by default the byte-level vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text to learn, both read back from its training sequence."""
    branches, members = chat_tree(rows)
    back = read_conversations(branches)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digests = back.select(
        "branch",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    return members.join(digests, "branch").drop("branch").withColumnRenamed("conv", "conv_id")
