"""Exact duplicates, by merging sorted runs of text digests up a tree.

Every document is dealt to one of many runs. A run is a list of (digest,
length, newest id, size) sorted by digest, with one entry per text. Each level
of the tree merges ``FAN_IN`` runs into one, keeping the largest id of a text
and adding up its size, until one run is left. The answers then go back down
the same tree, so a document only ever meets its own run's entry: a text that
fills a third of the table is one row per run at each level, never one task's
group.

Defined results: a null text counts as empty; empty texts equal each other;
rows that repeat both id and text are one document; a null id loses against
any other id; other columns are not read, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.sources.tables import materialize, read_table

FAN_IN = 16
TEXT_KEY = ["digest", "n_bytes"]


def digest_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per different (id, text): the id, the text's SHA-256 and its length in bytes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
    ).distinct()


def _store_run(entries: DataFrame) -> DataFrame:
    return materialize(entries.sortWithinPartitions("run", *TEXT_KEY), "digest-runs")


def _merge(entries: DataFrame, run: F.Column) -> DataFrame:
    return _store_run(
        entries.withColumn("run", run)
        .groupBy("run", *TEXT_KEY)
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, digest, keep_id (largest id with the same text) and group_size of every document."""
    spark = docs.sparkSession
    levels = 1
    while FAN_IN**levels < int(spark.conf.get("spark.sql.shuffle.partitions")):
        levels += 1
    run = F.pmod(F.xxhash64("id"), F.lit(FAN_IN**levels))
    members = materialize(digest_documents(docs, id_col, text_col).withColumn("run", run), "digests")
    tree = [_merge(members.withColumns({"keep_id": F.col("id"), "group_size": F.lit(1)}), F.col("run"))]
    for _ in range(levels):
        tree.append(_merge(tree[-1], F.floor(F.col("run") / FAN_IN)))
    answer = tree.pop()
    while tree:
        entries = tree.pop().select("run", *TEXT_KEY)
        below = entries.withColumn("parent", F.floor(F.col("run") / FAN_IN))
        answer = below.join(answer.withColumnRenamed("run", "parent"), ["parent", *TEXT_KEY]).drop("parent")
    return members.join(answer, ["run", *TEXT_KEY]).select("id", "digest", "keep_id", "group_size")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays and the size of its group of equal texts."""
    found = find_exact_copies(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one per text, all columns unchanged."""
    kept = (
        find_exact_copies(docs, id_col, text_col)
        .filter(F.col("id").eqNullSafe(F.col("keep_id")))
        .select(F.col("id").alias("__kept_id"), F.col("digest").alias("__kept_digest"))
    )
    digest = F.unhex(F.sha2(F.coalesce(docs[text_col], F.lit("")), 256))
    same = docs[id_col].eqNullSafe(kept["__kept_id"]) & (digest == kept["__kept_digest"])
    return docs.join(kept, same, "left_semi").dropDuplicates([id_col, text_col])
