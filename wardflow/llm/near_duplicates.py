"""Near-duplicate texts: a similarity join on the runs of five words they share.

Two texts are linked if the Jaccard similarity of their sets of five-word runs is 0.8 or
more. The join follows chosen paths: in each of several runs, all sets are split by a token
that each samples at random, so that similar sets mostly sample the same one. Buckets that
are still large are split again by the next sampled token; small ones are compared by brute
force. Runs repeat until a pair at the least similarity is missed as rarely as asked.

To keep the data small, buckets are compared by short sketches first. That leaves loose
groups of texts, and only texts in such a group are read again and compared by their full
sets. Texts with equal sets are compared once and counted as often as they occur. Groups and
buckets that stay large are cut into blocks and compared block by block, so no task holds
more than two blocks and no pairs are ever written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import saved
from wardflow.llm.words import mixed, runs, word_hashes
from wardflow.operators.graph import connected_components
from wardflow.session import read_table

WIDTH = 5
SIMILARITY = 0.8
MISSED = 0.001
DEPTH = 3
BUCKET = 200
BLOCK = 1000
SKETCH = 48
SKETCH_MARGIN = 0.3  # more than five standard errors of a sketch's similarity
BROADCAST_IDS = 500_000
TOKENS_AT_ONCE = 4096


def shingles(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The set of runs of ``width`` words; a shorter text is one run of all its words."""
    return np.unique(runs(words, min(width, len(words)) or 1))


def sampled_paths(tokens: np.ndarray, n_runs: int, depth: int = DEPTH) -> np.ndarray:
    """Nodes that a set visits: ``[run, level]``.

    At each node a set samples the token that comes first in the node's own random order of
    all tokens. Two sets sample the same one with a chance equal to their similarity.
    """
    nodes = np.empty((n_runs, depth), np.uint64)
    node = mixed(np.arange(1, n_runs + 1, dtype=np.uint64))
    for level in range(depth):
        order = (tokens[None, :] ^ node[:, None]) * np.uint64(0xD6E8FEB86659FD93)
        order ^= order >> np.uint64(32)
        node = mixed(node ^ tokens[order.argmin(axis=1)])
        nodes[:, level] = node
    return nodes


def sketch(tokens: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """16 bits of the first token in each of ``size`` random orders."""
    seeds = mixed(np.arange(1_000_001, 1_000_001 + size, dtype=np.uint64))
    return (mixed((tokens[None, :] * (seeds[:, None] | np.uint64(1))).min(axis=1))
            .astype(np.uint16))


def runs_needed(similarity: float = SIMILARITY, missed: float = MISSED, depth: int = DEPTH) -> int:
    """Runs after which a pair at the least similarity is missed with a chance of ``missed``."""
    return ceil(log(missed) / log(1 - similarity ** depth))


def profile(documents: DataFrame, n_runs: int) -> DataFrame:
    """``doc_id``, a 128-bit key of the text's set, its sketch and its paths (flat)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch["doc_id"], word_hashes(batch["text"].tolist())):
                tokens = shingles(words)
                if len(tokens):
                    keys = [int(mixed(tokens ^ np.uint64(k)).sum().astype(np.int64)) for k in (1, 2)]
                    paths = sampled_paths(tokens, n_runs).astype(np.int64).ravel()
                    rows.append((doc_id, *keys, sketch(tokens).tobytes(), paths))
            yield pd.DataFrame(rows, columns=["doc_id", "key", "key2", "sketch", "paths"])

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id long, key long, key2 long, sketch binary, paths array<long>")


def in_groups(compare: Callable[[pd.DataFrame], pd.DataFrame], columns: list[str]):
    """Run ``compare`` on each group of rows of a partition that is sorted by ``columns``.

    Small groups share one call of Spark's; only the group at hand is kept in memory.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[columns].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
            results = [compare(batch.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            if results:
                yield pd.concat(results, ignore_index=True)
            rest = batch.iloc[starts[-1]:]
        if rest is not None and len(rest):
            yield compare(rest)

    return run


def in_blocks(rows: DataFrame, group: str, size: Column, block_rows: int = BLOCK) -> DataFrame:
    """Deal the rows of each group so that every two blocks of it meet once.

    Adds ``_a`` and ``_b``, the pair of blocks, and ``_own``, the block of the row. Groups of
    one block are left as they are.
    """
    blocks = F.greatest(F.lit(1), F.ceil(size / block_rows)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    return (rows.withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"_a": F.least("_own", "_other"), "_b": F.greatest("_own", "_other")})
            .drop("_other").repartition(group, "_a", "_b").sortWithinPartitions(group, "_a", "_b"))


def joined(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row it is connected to."""
    label = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(reach, label[None, :], len(label)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _between_blocks(rows: pd.DataFrame) -> np.ndarray:
    """Which pairs count here: all inside one block, else those across the two blocks."""
    own = rows["_own"].to_numpy()
    if rows["_a"].iloc[0] == rows["_b"].iloc[0]:
        return ~np.eye(len(rows), dtype=bool)
    return own[:, None] != own[None, :]


def _loose_links(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(len(rows), -1)
        alike = np.zeros((len(rows), len(rows)), np.int16)
        for column in sketches.T:
            alike += column[:, None] == column[None, :]
        linked = (alike >= least * sketches.shape[1]) & _between_blocks(rows)
        ids = rows["doc_id"].to_numpy()
        some = linked.any(axis=1)
        return pd.DataFrame({"id": ids[some], "key": ids[joined(linked)][some]})

    return compare


def _exact_links(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["tokens"]]
        sizes = np.array([len(s) for s in sets])
        values, token = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(token, kind="stable")
        token, row = token[order], row[order]
        cuts = np.searchsorted(token, np.arange(0, len(values) + TOKENS_AT_ONCE, TOKENS_AT_ONCE))
        for start, end in zip(cuts[:-1], cuts[1:]):
            part = np.zeros((len(sets), TOKENS_AT_ONCE), np.float32)
            part[row[start:end], token[start:end] % TOKENS_AT_ONCE] = 1
            shared += part @ part.T
        linked = shared >= least * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
        linked &= _between_blocks(rows)
        ids = rows["doc_id"].to_numpy()
        some = linked.any(axis=1)
        return pd.DataFrame({"id": ids[some], "key": ids[joined(linked)][some],
                             "links": (linked @ rows["copies"].to_numpy())[some]})

    return compare


def buckets(paths: DataFrame, depth: int = DEPTH, limit: int = BUCKET) -> DataFrame:
    """``doc_id, bucket, size``: where each set ends up, without those that are alone there.

    ``paths`` has ``doc_id`` and the nodes ``level0``, ``level1``, ... of one run. A node of
    more than ``limit`` sets is split into the nodes below it, down to the last level.
    """
    done = None
    for level in range(depth):
        node = F.col(f"level{level}").alias("bucket")
        sizes = paths.groupBy(node).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        placed = (paths.withColumn("bucket", F.col(f"level{level}")).join(sizes, "bucket"))
        last = level == depth - 1
        small = (placed if last else placed.where(F.col("size") <= limit)).select(
            "doc_id", "bucket", "size")
        done = small if done is None else done.unionByName(small)
        if not last:
            paths = saved(placed.where(F.col("size") > limit).drop("bucket", "size"), "large_buckets")
    return done


def _token_sets(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["tokens"] = [shingles(w).tobytes() for w in word_hashes(batch["text"].tolist())]
            yield batch.drop(columns="text")

    return documents.mapInPandas(
        run, "doc_id long, group long, size long, copies long, tokens binary")


def similarity_classes(documents: DataFrame, similarity: float = SIMILARITY,
                       missed: float = MISSED) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row with ``doc_id, text``.

    ``n_links`` counts the other texts that are at least as similar as asked, copies
    included. ``class_id`` is the least id that a text reaches over such links. NULL texts
    and texts without a word are linked to nothing.
    """
    spark = documents.sparkSession
    n_runs = runs_needed(similarity, missed)
    profiles = saved(profile(documents, n_runs), "profiles")
    equal = saved(profiles.groupBy("key", "key2").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal_sets")
    firsts = profiles.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    levels = [F.get("paths", F.col("_run") * DEPTH + i).alias(f"level{i}") for i in range(DEPTH)]
    paths = firsts.select("doc_id", "paths", F.explode(F.sequence(
        F.lit(0), F.lit(n_runs - 1))).alias("_run")).select("doc_id", *levels)
    placed = saved(buckets(paths), "buckets")
    loose = in_blocks(placed.join(profiles.select("doc_id", "sketch"), "doc_id"), "bucket",
                      F.col("size")).mapInPandas(
        in_groups(_loose_links(similarity - SKETCH_MARGIN), ["bucket", "_a", "_b"]),
        "id long, key long")
    loose = saved(loose.distinct(), "loose_links")

    groups = connected_components(spark, loose.select("id"), loose)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = saved(groups.join(sizes, "component").join(
        equal.withColumnRenamed("first", "id"), "id").select(
        F.col("id").alias("doc_id"), F.col("component").alias("group"), "size", "copies"),
        "loose_groups")
    # Reading the texts again needs no shuffle of them while the ids fit into memory.
    few = members.count() <= BROADCAST_IDS
    texts = documents.select("doc_id", "text").join(F.broadcast(members) if few else members, "doc_id")
    sets = in_blocks(_token_sets(texts.select("doc_id", "group", "size", "copies", "text")),
                     "group", F.col("size"))
    links = saved(sets.mapInPandas(
        in_groups(_exact_links(similarity), ["group", "_a", "_b"]), "id long, key long, links long"),
        "links")
    classes = connected_components(spark, links.select("id"), links.select("id", "key"))
    found = equal.join(links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")),
                       "first", "left").join(classes.withColumnRenamed("id", "first"), "first", "left")
    # Copies of one text may be many: their class is looked up by key, which Spark can split.
    by_key = found.select("key", "key2", F.coalesce("component", "first").alias("class_id"),
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = profiles.select("doc_id", "key", "key2").join(by_key, ["key", "key2"]).select(
        "doc_id", "class_id", "n_links")
    wordless = documents.select("doc_id").join(profiles.select("doc_id"), "doc_id", "left_anti")
    return known.unionByName(wordless.select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar texts of every document, and how many others it is linked to."""
    return similarity_classes(read_table(spark, data_dir, "documents"))
