"""Best-fit packing of tokenised documents into training sequences.

Documents become pieces of at most ``SEQUENCE_TOKENS`` tokens. Packing is
hierarchical: pieces are dealt to groups of bounded size, every group packs
its own best-fit (longest first, each into the fullest sequence that takes
it) and closes its nearly full sequences. The underfull ones go up the tree
as items of the next round, dealt anew to fewer groups, until one group holds
them all or a round saves next to nothing.

Defined results: a null text is an empty document, which is one piece holding
just the end token; a repeated row is packed as often as it occurs; a null id
stays null; other columns are not read.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.batches import bound_batches
from citydesk.sources.tables import materialize, read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = (0).to_bytes(4, "little")
#: Items that one task packs in a round, on average.
GROUP_ITEMS = 20_000
#: A sequence with no more free tokens than this is closed.
NEARLY_FULL = 4
#: Rounds stop when one saves less than this share of the open sequences.
LEAST_SAVING = 0.01
#: Words a tokenising process remembers at most: the first it meets, which most of the frequent ones are among.
REMEMBERED_WORDS = 400_000


#: A full stop or comma between a letter and white space: always a token of its own.
CLOSING_MARK = re.compile(rb"(?<=[a-z])(?=[.,](?:\s|$))")


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words met before.

    The vocabulary ignores case and never joins text across white space, so a
    text's ids are those of its words in a row. Ids are kept as little-endian
    32-bit numbers.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[bytes, bytes] = {}
        self.left_out = 0

    def encode(self, text: str | None) -> bytes:
        raw = (text or "").encode("utf-8")
        if b"<|" not in raw:  # special tokens are written so, and their case matters
            raw = CLOSING_MARK.sub(b" ", raw.lower())
        words = raw.split()
        parts = list(map(self.known.get, words))
        if None in parts:
            missing = [i for i, ids in enumerate(parts) if ids is None]
            new = self._encode_words({words[i] for i in missing})
            for i in missing:
                parts[i] = new[words[i]]
            self._remember(new)
        return b"".join(parts)

    def _remember(self, new: dict[bytes, bytes]) -> None:
        if len(self.known) + len(new) <= REMEMBERED_WORDS:
            self.known |= new
            return
        # Texts of another kind bring other words: start afresh when the full memory has missed many.
        self.left_out += len(new)
        if self.left_out > 4 * REMEMBERED_WORDS:
            self.known, self.left_out = {}, 0

    def _encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)
        return {w: struct.pack(f"<{len(e.ids)}I", *e.ids) for w, e in zip(words, encoded, strict=True)}


_TOKENIZERS: dict[str, WordTokenizer] = {}


def shared_tokenizer(vocabulary: str) -> WordTokenizer:
    """The process's tokenizer: tasks that follow each other in one worker share what it remembers."""
    if vocabulary not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[vocabulary] = WordTokenizer(vocabulary)
    return _TOKENIZERS[vocabulary]


def tokenized_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document: id, piece, start, length and the CRC-32 of its ids."""
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    step = 4 * SEQUENCE_TOKENS

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = shared_tokenizer(vocabulary)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                ids = tokenizer.encode(text) + END_TOKEN
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"id": batch["id"].dtype}) if len(out) else out

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> tuple[list[int], list[int], list[int]]:
    """Pack lengths given longest first; (bin of each, offset of each, fill of each bin).

    Open bins lie in stacks by free space, and one integer has a bit for each
    stack in use, so the tightest bin that fits is found in constant time.
    """
    stacks: dict[int, list[int]] = {}
    in_use = 0
    bins, offsets, fill = [], [], []
    for length in lengths:
        fitting = in_use >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = stacks[free].pop()
            if not stacks[free]:
                in_use ^= 1 << free
        else:
            free, chosen = capacity, len(fill)
            fill.append(0)
        bins.append(chosen)
        offsets.append(capacity - free)
        fill[chosen] += length
        left = free - length
        if left:
            stacks.setdefault(left, []).append(chosen)
            in_use |= 1 << left
    return bins, offsets, fill


def _pack_group(items: pd.DataFrame) -> pd.DataFrame:
    """Places of one group's items. A bin is named after the item at its start."""
    items = items.sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
    bins, offsets, fill = best_fit(items["length"].tolist())
    first = items["item"].to_numpy()[[i for i, at in enumerate(offsets) if at == 0]]
    return pd.DataFrame({"item": items["item"], "bin": first[bins], "at": offsets, "fill": [fill[b] for b in bins]})


def _pack_round(items: DataFrame, groups: int, turn: int) -> DataFrame:
    dealt = items.withColumn("task", F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(groups)))
    packed = dealt.groupBy("task").applyInPandas(
        lambda group: _pack_group(group), "item long, bin long, at long, fill long"
    )
    return materialize(packed, "packing-round")


def pack(pieces: DataFrame) -> DataFrame:
    """The pieces with the sequence each one lies in and its place there."""
    pieces = materialize(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    items, rounds = pieces.select("item", "length"), []
    left = items.count()
    while left:
        groups = -(-left // GROUP_ITEMS)
        placed = _pack_round(items, groups, len(rounds))
        rounds.append(placed)
        items = placed.filter((F.col("at") == 0) & (F.col("fill") < SEQUENCE_TOKENS - NEARLY_FULL)).select(
            F.col("bin").alias("item"), F.col("fill").alias("length")
        )
        opened, left = left, items.count()
        if groups == 1 or (len(rounds) > 1 and left > (1 - LEAST_SAVING) * opened):
            break
    # From the last round down: where each sequence of a round ended up.
    final = None
    for placed in reversed(rounds):
        places = placed.select("item", "bin", "at")
        if final is not None:
            moved = final.select(F.col("item").alias("bin"), F.col("bin").alias("moved_to"), F.col("at").alias("shift"))
            places = places.join(moved, "bin", "left").select(
                "item",
                F.coalesce("moved_to", "bin").alias("bin"),
                (F.col("at") + F.coalesce("shift", F.lit(0))).alias("at"),
            )
        final = places
    if final is None:
        return pieces.drop("item").withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    return pieces.join(final, "item").drop("item").withColumnsRenamed({"bin": "sequence_id", "at": "offset"})


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame) -> DataFrame:
    """All documents cut, packed and placed; one row per piece."""
    return pack(tokenized_pieces(docs, read_vocabulary())).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
