"""Alignment of two tokenizers' tokens over the same texts.

Texts are encoded by a byte-level vocabulary (A) and by a word-piece one (B).
Both cut the same bytes, a space and the text, so tokens are intervals of
bytes. Overlapping intervals coalesce into groups, the smallest stretches that
both vocabularies cut alike, and each overlap of an A and a B token is a link.
How often a pair of ids is linked in the whole corpus says which A token
stands for a B token, for instance to carry embeddings or probabilities over
from one model to another.

Texts are encoded once and stored in runs. A run counts its own links per pair
of ids; these counts are added up, and each run gets back the totals of just
the pairs that it holds. No task sees the pairs of the whole corpus, and no text
is compared with another.

Defined results: a null or empty text, or one that a vocabulary does not give
back byte by byte, has no tokens: its counts are 0 and ``groups`` is empty. A
repeated row is counted and returned as often as it occurs; a null id stays
null; other columns are not read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.batches import bound_batches
from citydesk.sources.tables import materialize, new_work_dir, read_table

#: Characters of the texts that share one table of link counts (a longer text has its own).
RUN_CHARS = 16 << 20
#: Characters whose tokens are aligned at once (a longer word is aligned whole).
PART_CHARS = 1 << 19
#: How the byte-level vocabulary cuts texts before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after a character that is not white space: no token of either vocabulary spans these two.
WORD_START = re.compile(r"(?<=[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]) ")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a byte as its Latin-1 character if that is printable, else as one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_encoder(vocabulary: str):
    """An encoder of plain text (special tokens' strings included) for a byte-level vocabulary file, and its tokens' lengths in bytes."""
    import tiktoken

    model = json.loads(vocabulary)["model"]
    byte_of = _byte_of_character()
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    # Ids double as merge ranks only if tokens are numbered in the order of their merges.
    if [model["vocab"][name] for name in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("the byte-level vocabulary is not numbered in the order of its merges")
    ranks = {bytes(byte_of[c] for c in name): model["vocab"][name] for name in [*byte_of, *merged]}
    lengths = np.zeros(len(ranks), np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), lengths


class TokenizerPair:
    """Encodes texts under a byte-level vocabulary (A) and a word-piece model (B) and knows their tokens' bytes."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        import sentencepiece

        self.a, self.a_length = byte_level_encoder(byte_vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes):
            raise ValueError("the piece vocabulary has tokens that span words")
        self.b_length = np.array([len(x) for x in self.b_bytes], np.int64)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()

    def encode(self, text: str | None) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of a space and the text, in parts of bounded length; none if a vocabulary does not give the bytes back."""
        found = []
        for part in text_parts(text or ""):
            a = self.a.encode_to_numpy(" " + part, disallowed_special=())
            b = self.b.encode(part) if part else [self.b.piece_to_id("\u2581")]
            if b"".join([self.b_bytes[i] for i in b]) != (" " + part).encode():
                return []
            found.append((a, np.array(b, np.uint32)))
        return found


def text_parts(text: str) -> Iterator[str]:
    """A text in parts of about ``PART_CHARS``, cut before words, each without the space before it."""
    at = 0
    while len(text) - at > PART_CHARS:
        cut = WORD_START.search(text, at + PART_CHARS)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.end()
    if text:
        yield text[at:]


class Alignment:
    """Groups and links of a block: parts of texts whose tokens lie end to end."""

    def __init__(self, pair: TokenizerPair, parts: list[tuple[np.ndarray, np.ndarray]]):
        self.a, self.b = (np.concatenate(x) for x in zip(*parts, strict=True))
        self.a_bounds, self.b_bounds = (np.cumsum([0, *map(len, x)]) for x in zip(*parts, strict=True))
        a_length, b_length = pair.a_length[self.a], pair.b_length[self.b]
        self.a_end, self.b_end = np.cumsum(a_length), np.cumsum(b_length)
        self.a_start, self.b_start = self.a_end - a_length, self.b_end - b_length
        self._coalesce()
        self._link()

    def _coalesce(self) -> None:
        """Number the groups: one ends where the next token starts at or after all ends so far."""
        start = np.concatenate([self.a_start, self.b_start])
        end = np.concatenate([self.a_end, self.b_end])
        side = np.repeat(np.array([0, 1], np.int8), [len(self.a), len(self.b)])
        order = np.lexsort((side, start))
        reach = np.maximum.accumulate(end[order])
        breaks = np.ones(len(order), bool)
        breaks[1:] = start[order][1:] >= reach[:-1]
        group = np.cumsum(breaks) - 1
        # Within a group, the A tokens come before the B tokens.
        inner = np.lexsort((side[order], group))
        self.order, self.side, self.group = order[inner], side[order][inner], group[inner]
        # Every part ends a group, so its number of groups follows from its last byte.
        first_byte = start[order][breaks]
        part_ends = np.concatenate([[0], self.a_end])[self.a_bounds]
        self.groups_of_part = np.diff(np.searchsorted(first_byte, part_ends))

    def _link(self) -> None:
        """Expand the overlaps: an A token is linked to a run of B tokens, all of its own group."""
        first = np.searchsorted(self.b_end, self.a_start, "right")
        count = np.searchsorted(self.b_start, self.a_end, "left") - first
        total = np.concatenate([[0], np.cumsum(count)])
        b = np.arange(total[-1]) + np.repeat(first - total[:-1], count)
        self.links = (np.repeat(self.a, count).astype(np.int64) << 32) | self.b[b]
        self.link_bounds = total[self.a_bounds]

    def texts(self) -> list[str]:
        """Each part's groups as ``a1,a2|b1;a3|b2,b3``: the ids of A and B in order."""
        ids = np.concatenate([self.a, self.b])[self.order]
        width = max(len(str(int(ids.max(initial=0)))), 1)
        characters = np.zeros((len(ids), width + 1), np.uint8)
        rest = ids.copy()
        for place in range(width - 1, -1, -1):
            characters[:, place] = np.where((rest > 0) | (place == width - 1), rest % 10 + ord("0"), 0)
            rest //= 10
        characters[:, width] = ord(",")
        turn = np.flatnonzero(np.diff(self.side) == 1)
        characters[turn, width] = ord("|")
        characters[np.flatnonzero(np.diff(self.group)), width] = ord(";")
        ends = (self.a_bounds + self.b_bounds)[1:] - 1
        characters[ends[ends >= 0], width] = ord("\n")
        flat = characters.ravel()
        return flat[flat > 0].tobytes().decode("ascii").split("\n")[:-1]


def aligned_blocks(pair: TokenizerPair, encoded: Iterator[list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[np.ndarray, Alignment]]:
    """Alignments of many encoded texts, a bounded block at a time, with the index of the text that each part belongs to."""
    held, owner, size = [], [], 0
    for i, parts in enumerate(encoded):
        for ids in parts:
            held.append(ids)
            owner.append(i)
            size += len(ids[0])
            if size >= PART_CHARS // 4:
                yield np.array(owner), Alignment(pair, held)
                held, owner, size = [], [], 0
    if held:
        yield np.array(owner), Alignment(pair, held)


_PAIRS: dict[int, TokenizerPair] = {}


def _shared_pair(vocabularies: tuple[str, bytes]) -> TokenizerPair:
    """The process's tokenizers, which tasks that follow each other in one worker share."""
    key = hash(vocabularies)
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = TokenizerPair(*vocabularies)
    return _PAIRS[key]


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level vocabulary and the piece model; by default from ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_vocabulary = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return byte_vocabulary, file.read()


def _pack(parts: list[np.ndarray], kind: type) -> list[bytes]:
    import zstandard

    return [zstandard.compress(ids.astype(kind).tobytes(), 1) for ids in parts]


def _unpack(parts: list[bytes], kind: type) -> list[np.ndarray]:
    import zstandard

    return [np.frombuffer(zstandard.decompress(x), kind) for x in parts]


def _id_kind(lengths: np.ndarray) -> type:
    return np.uint16 if len(lengths) <= 1 << 16 else np.uint32


def _unpack_texts(pair: TokenizerPair, a: list[list[bytes]], b: list[list[bytes]]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The encoded texts of two stored columns."""
    kinds = _id_kind(pair.a_length), _id_kind(pair.b_length)
    for in_a, in_b in zip(a, b, strict=True):
        yield list(zip(_unpack(in_a, kinds[0]), _unpack(in_b, kinds[1]), strict=True))


def encode_texts(texts: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """Compressed token ids of every text (columns ``id`` and ``text``), dealt to runs of bounded size."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _shared_pair(vocabularies)
        kinds = _id_kind(pair.a_length), _id_kind(pair.b_length)
        run, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            runs, a, b = [], [], []
            for text in batch.column("text").to_pylist():
                if size > RUN_CHARS:
                    run, size = run + 1, 0
                size += len(text or "")
                parts = pair.encode(text)
                runs.append(run)
                a.append(_pack([x for x, _ in parts], kinds[0]))
                b.append(_pack([x for _, x in parts], kinds[1]))
            kind = pa.list_(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs, pa.int64()), batch.column("id"), pa.array(a, kind), pa.array(b, kind)], ["run", "id", "a", "b"]
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(encode, f"run long, id {id_type}, a array<binary>, b array<binary>")


def _store_by_run(rows: DataFrame, purpose: str) -> DataFrame:
    """Store rows in buckets by run, so that grouping them by run later moves none of them."""
    spark = rows.sparkSession
    name = f"{purpose}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, purpose)
    rows.write.bucketBy(buckets, "run").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def count_links(encoded: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """Links per run and pair of ids (``pair`` holds A's id in its upper 32 bits); a run's counts can come in parts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _shared_pair(vocabularies)
        run, found = None, []

        def result() -> Iterator[pa.RecordBatch]:
            if found:
                links, number = _add_up(found)
                yield pa.RecordBatch.from_pydict({"run": np.full(len(links), run), "pair": links, "links": number})

        for batch in batches:
            runs = batch.column("run").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(runs)) + 1), len(runs)] if len(runs) else [0]
            for first, end in zip(edges[:-1], edges[1:], strict=True):
                if runs[first] != run:
                    yield from result()
                    run, found = runs[first], []
                columns = (batch.column(name).slice(first, end - first).to_pylist() for name in "ab")
                for _, block in aligned_blocks(pair, _unpack_texts(pair, *columns)):
                    found.append(np.unique(block.links, return_counts=True))
                if len(found) > 16:
                    found = [_add_up(found)]
        yield from result()

    return encoded.select("run", "a", "b").mapInArrow(count, "run long, pair long, links long")


def _add_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, numbers = (np.concatenate(x) for x in zip(*counts, strict=True))
    pairs, place = np.unique(keys, return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, numbers)
    return pairs, total


def _score_run(pair: TokenizerPair, texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Results of one run's texts, given the corpus-wide counts of the pairs that it holds."""
    pairs, total, best = (totals.column(name).to_numpy() for name in ("pair", "total", "is_best"))
    order = np.argsort(pairs)
    pairs, total, best = pairs[order], total[order], best[order].astype(np.int64)
    sums = np.zeros((6, texts.num_rows), np.int64)
    groups: list[list[str]] = [[] for _ in range(texts.num_rows)]
    columns = (texts.column(name).to_pylist() for name in "ab")
    for owner, block in aligned_blocks(pair, _unpack_texts(pair, *columns)):
        place = np.searchsorted(pairs, block.links)
        values = [
            np.diff(block.a_bounds),
            np.diff(block.b_bounds),
            block.groups_of_part,
            np.diff(block.link_bounds),
            *(np.diff(np.concatenate([[0], np.cumsum(x[place])])[block.link_bounds]) for x in (best, total)),
        ]
        for row, value in zip(sums, values, strict=True):
            np.add.at(row, owner, value)
        for i, text in zip(owner, block.texts(), strict=True):
            groups[i].append(text)
    return pa.table(
        [texts.column("id"), *map(pa.array, sums), pa.array([";".join(x) for x in groups], pa.string())],
        ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
    )


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Aligned tokens of every text, with what the whole corpus says about their links.

    Returns the id, numbers of tokens (``n_a``, ``n_b``), groups and links;
    ``n_best``, the links whose pair is the most frequent one of its B id;
    ``count_sum``, the corpus-wide counts of the links' pairs added up; and
    ``groups``, the aligned ids as ``a1,a2|b1;a3|b2,b3``.
    """
    bound_batches(docs.sparkSession)
    vocabularies = read_vocabularies(tokenizer_dir)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoded = _store_by_run(encode_texts(texts, vocabularies), "encoded_texts")
    counts = materialize(count_links(encoded, vocabularies), "link-counts")
    totals = counts.groupBy("pair").agg(F.sum("links").alias("total")).withColumn("b", F.expr("pair & 4294967295"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("is_best"))
    needed = counts.select("run", "pair").distinct().join(totals, "pair")
    id_type = encoded.schema["id"].dataType.simpleString()
    scored = (
        encoded.groupBy("run")
        .cogroup(needed.groupBy("run"))
        .applyInArrow(
            lambda run_texts, run_totals: _score_run(_shared_pair(vocabularies), run_texts, run_totals),
            f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
        )
    )
    return scored.withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how its tokens under two vocabularies line up, with a digest of the aligned ids."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(read_table(spark, folder, "documents")).withColumn("groups_sha256", digest).drop("groups")
