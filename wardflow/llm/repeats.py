"""Remove text that an earlier document holds already, to the byte.

A byte goes if a string of 50 bytes around it also starts in a document with a smaller id.
Such strings are found on a Burrows-Wheeler transform: its suffixes are split into intervals
of equal prefixes, breadth first and one byte longer each time, and after 50 bytes the
suffixes still together share such a string. Backward extension gives each next level from
the one before.

No machine could hold one transform of the corpus, so equal strings are brought together
first. Of the 16-byte grams in a 50-byte string, the one with the least hash is its anchor:
equal strings have equal anchors. Each text is thus cut into fragments, the strings with the
same anchor. Many texts may have an anchor and no 50-byte string in common, so what surrounds it
is looked at too: of the 16 bytes before the anchor and those behind it, one lies in the string,
and with the anchor it makes the string's context. Strings whose context no other text has are
dropped, equal fragments are merged, and what is left is transformed in small pieces that hold
whole anchors.

An anchor inside a common phrase may have ever new text around it. Fragments of such frequent
anchors are cut finer, by the place of the anchor in the string, and get a longer anchor that
covers most of the string. So they spread over many pieces.

Copies of a whole text are settled by their digest before all this.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import saved
from wardflow.llm.near_duplicates import in_groups
from wardflow.llm.words import BASE, mixed
from wardflow.session import read_table

LENGTH = 50
GRAM = 16
HEAD = 8
PLACE_BITS = 30
SLICE_BYTES = 1_000_000
LONGEST_RUN = 5_040  # a multiple of most short periods, so that pieces of periodic text are equal
FREQUENT = 10_000
FINE = 5
CONTEXTS_PER_GROUP = 1_500_000
CONTEXTS_AT_ONCE = 1_500_000
BYTES_PER_CONTEXT = 9
PIECE_BYTES = 400_000
MERGED_ROWS = 200_000
BROADCAST_BYTES = 64_000_000
SEPARATOR = b"\xff"  # occurs in no UTF-8 text


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the 16 bytes at each place of a text."""
    grams = np.frombuffer(data, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | grams[width:] << np.uint64(8 * width)
    return mixed(grams[:-8] * BASE + mixed(grams[8:]))


def anchor_places(grams: np.ndarray) -> np.ndarray:
    """For each 50-byte string of a text where in the text its anchor starts."""
    # Hash and place in one number, so that the least of a window also says where it stands.
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    window, width = LENGTH - GRAM + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    return (least & place).astype(np.int64)


def window_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each 50-byte string of a text its anchor, and where in the text the anchor starts."""
    grams = gram_hashes(data)
    places = anchor_places(grams)
    return grams[places], places


def context_runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Neighbouring 50-byte strings with the same context: anchor, context, first and last string + 1.

    An anchor in the first half of a string has its context behind it, any other before it. Both
    follow from the string alone, so equal strings have equal contexts.
    """
    grams = gram_hashes(data)
    places = anchor_places(grams)
    late = places - np.arange(len(places)) > GRAM
    starts = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]) | (late[1:] != late[:-1])]))
    places = places[starts]
    context = places - GRAM * late[starts]
    return (grams[places], mixed(grams[context] * BASE + grams[context + GRAM]),
            starts, np.append(starts[1:], len(late)))


def _slices(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Long texts are worked through in slices, which share no 50-byte string."""
    for at in range(0, len(data) - LENGTH + 1, SLICE_BYTES):
        yield at, data[at:at + SLICE_BYTES + LENGTH - 1]


def text_contexts(data: bytes) -> np.ndarray:
    """The different contexts of a text's 50-byte strings."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(context_runs(part)[1] for _, part in _slices(data))]))


def text_fragments(data: bytes, shared: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of each fragment of a text; all its 50-byte strings lie in one.

    With ``shared``, the lower halves of contexts, only the strings with these contexts do. Long
    fragments, which only periodic text has, are cut into several.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at, part in _slices(data):
        anchors, contexts, starts, ends = context_runs(part)
        if shared is not None:
            own = np.isin(contexts.astype(np.uint32), shared)
            anchors, starts, ends = anchors[own], starts[own], ends[own]
        if not len(starts):
            continue
        first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != ends[:-1])]))
        anchors, starts, ends = anchors[first], starts[first], ends[np.append(first[1:], len(ends)) - 1]
        if (ends - starts).max() > LONGEST_RUN:
            pieces = -(-(ends - starts) // LONGEST_RUN)
            starts = np.concatenate([np.arange(start, end, LONGEST_RUN)
                                     for start, end in zip(starts.tolist(), ends.tolist())])
            anchors, ends = np.repeat(anchors, pieces), np.minimum(starts + LONGEST_RUN, np.repeat(ends, pieces))
        found.append((anchors, at + starts, at + ends + LENGTH - 1))
    anchors, starts, ends = (np.concatenate(parts) for parts in zip(*found))
    return anchors, starts, ends


def fine_fragments(fragment: bytes) -> list[tuple[int, int, int]]:
    """Cut a fragment finer: longer anchor, start and end of each part.

    Strings of a part have the first anchor at nearly the same place, so they share all but a
    few bytes at either end. A hash of what they share is their new anchor. Both follow from
    the string alone, so equal strings still meet.
    """
    _, places = window_anchors(fragment)
    before = places - np.arange(len(places))
    part = places * LENGTH + before // FINE
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    ends = np.append(starts[1:], len(part)) + LENGTH - 1
    rows = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        place, least = int(places[start]), int(before[start]) // FINE * FINE
        shared = fragment[place - least:place - least + LENGTH - FINE + 1]
        digest = blake2b(shared, digest_size=8, salt=bytes([least])).digest()
        rows.append((int.from_bytes(digest, "little", signed=True), start, end))
    return rows


def context_groups(documents: DataFrame, groups: int) -> DataFrame:
    """The contexts of all texts, packed by group: many texts to a row.

    ``documents`` has ``key``, which equal texts share, and ``text``. Copies that lie close
    together are looked at once. Contexts keep their lower halves only, which tell those of one
    group apart well enough: a mistake only adds a fragment to look at.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("key")
            contexts = [text_contexts((t or "").encode()) for t in batch["text"]]
            owner = np.repeat(batch["key"].to_numpy(np.int64), [len(c) for c in contexts])
            contexts = np.concatenate([*contexts, np.zeros(0, np.uint64)])
            group = (contexts >> np.uint64(32)) % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            contexts = contexts.astype(np.uint32)
            rows = []
            for g in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[g]:cuts[g + 1]]
                keys, counts = _runs(owner[own])
                rows.append((g, contexts[own].tobytes(), keys.tobytes(), counts.tobytes()))
            yield pd.DataFrame(rows, columns=["group", "contexts", "keys", "counts"])

    return documents.select("key", "text").mapInPandas(
        run, "group int, contexts binary, keys binary, counts binary")


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.diff(np.append(starts, len(values))).astype(np.uint32)


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of packed rows, and the key of each."""
    return (np.frombuffer(b"".join(rows["contexts"]), np.uint32),
            np.repeat(np.frombuffer(b"".join(rows["keys"]), np.int64),
                      np.frombuffer(b"".join(rows["counts"]), np.uint32)))


class _Met:
    """The different contexts of a group so far: one text of each, and whether others have it too."""

    def __init__(self):
        self.contexts, self.keys = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.shared = np.zeros(0, bool)

    def add(self, contexts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in more contexts; returns those now known to be shared, with their texts."""
        contexts, keys = np.concatenate([self.contexts, contexts]), np.concatenate([self.keys, keys])
        told = np.concatenate([self.shared, np.zeros(len(contexts) - len(self.shared), bool)])
        order = np.argsort(contexts, kind="stable")
        contexts, keys, told = contexts[order], keys[order], told[order]
        starts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
        least = np.minimum.reduceat(keys, starts)
        shared = (least != np.maximum.reduceat(keys, starts)) | np.logical_or.reduceat(told, starts)
        new = np.repeat(shared, np.diff(np.append(starts, len(contexts)))) & ~told
        self.contexts, self.keys, self.shared = contexts[starts], least, shared
        return contexts[new], keys[new]


def _packed_by_text(contexts: list[np.ndarray], keys: list[np.ndarray], buckets: int) -> pd.DataFrame:
    """Contexts and their texts, by the bucket of the text: many texts to a row."""
    contexts, keys = np.concatenate(contexts), np.concatenate(keys)
    bucket = (keys.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
    order = np.lexsort((keys, bucket))
    contexts, keys = contexts[order], keys[order]
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        owners, counts = _runs(keys[cuts[b]:cuts[b + 1]])
        rows.append((b, contexts[cuts[b]:cuts[b + 1]].tobytes(), owners.tobytes(), counts.tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "contexts", "keys", "counts"])


def shared_contexts(packed: DataFrame, buckets: int) -> DataFrame:
    """``key, shared``: for each text the contexts that other texts have too.

    ``packed`` comes from ``context_groups``. A group is read in portions, and only its different
    contexts are kept in memory, however many texts have them.
    """
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, met, contexts, keys = None, _Met(), [], []
        for batch in batches:
            sizes = np.cumsum(batch["contexts"].map(len)) // (4 * CONTEXTS_AT_ONCE)
            for (own, _), rows in batch.groupby(["group", sizes.rename("portion")]):
                if own != group:
                    group, met = own, _Met()
                found = met.add(*_unpacked(rows))
                contexts.append(found[0])
                keys.append(found[1])
                if sum(map(len, keys)) >= CONTEXTS_AT_ONCE:
                    yield _packed_by_text(contexts, keys, buckets)
                    contexts, keys = [], []
        if keys:
            yield _packed_by_text(contexts, keys, buckets)

    def by_text(rows: pd.DataFrame) -> pd.DataFrame:
        contexts, keys = _unpacked(rows)
        order = np.argsort(keys, kind="stable")
        owners, counts = _runs(keys[order])
        ends = np.cumsum(counts, dtype=np.int64) * contexts.itemsize
        data = contexts[order].tobytes()
        return pd.DataFrame({"key": owners, "shared": [
            data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]})

    return (packed.repartition("group").sortWithinPartitions("group")
            .mapInPandas(meet, "bucket int, contexts binary, keys binary, counts binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(in_groups(by_text, ["bucket"]), "key long, shared binary"))


def _cut_fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The fragments of each text whose contexts are shared."""
    for batch in batches:
        rows = []
        for doc_id, text, shared in zip(batch["doc_id"], batch["text"], batch["shared"]):
            data = text.encode()
            anchors, starts, ends = text_fragments(data, np.frombuffer(shared, np.uint32))
            rows += [(a, data[s:e], doc_id, s) for a, s, e in
                     zip(anchors.astype(np.int64).tolist(), starts.tolist(), ends.tolist())]
            if len(rows) > 50_000:
                yield pd.DataFrame(rows, columns=["anchor", "fragment", "doc_id", "start"])
                rows = []
        yield pd.DataFrame(rows, columns=["anchor", "fragment", "doc_id", "start"])


def _cut_finely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(anchor, fragment[start:end], doc_id, at + start)
                for fragment, doc_id, at in zip(batch["fragment"], batch["doc_id"], batch["start"])
                for anchor, start, end in fine_fragments(fragment)]
        yield pd.DataFrame(rows, columns=["anchor", "fragment", "doc_id", "start"])


def spread_fragments(fragments: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Cut the fragments finer whose anchor more than ``frequent`` fragments have."""
    counts = fragments.groupBy("anchor").count().where(F.col("count") > frequent)
    anchors = saved(counts.select("anchor"), "frequent_anchors")
    fine = fragments.join(anchors, "anchor", "left_semi").select("fragment", "doc_id", "start").mapInPandas(
        _cut_finely, "anchor long, fragment binary, doc_id long, start int")
    fine = saved(fine.withColumn("digest", F.xxhash64("fragment")), "fine_fragments")
    return fragments.join(anchors, "anchor", "left_anti").unionByName(fine)


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes, in the order of at least their first ``LENGTH`` bytes.

    Also returns the first ``HEAD`` bytes of each suffix in that order, as one number.
    """
    padded = np.concatenate([text, np.zeros(HEAD, np.uint8)])
    heads = np.zeros(len(text), np.uint64)
    for i in range(HEAD):
        heads = heads << np.uint64(8) | padded[i:i + len(text)]
    keys, width = heads, HEAD
    while True:
        order = np.argsort(keys)
        if width >= LENGTH:
            return order, heads[order]
        ranks = np.empty(len(text), np.uint64)
        ranks[order] = np.cumsum(np.concatenate([[1], np.diff(keys[order]) != 0]))
        keys = ranks << np.uint64(32)
        keys[:-width] |= ranks[width:]
        width *= 2


def equal_prefixes(order: np.ndarray, heads: np.ndarray, left: np.ndarray,
                   length: int = LENGTH) -> np.ndarray:
    """Interval number of each place in ``order``: equal for equal prefixes of ``length`` bytes.

    Starts with the intervals of the first ``HEAD`` bytes. The string one byte longer in front of a
    suffix is a place of the transform too; two neighbours are parted by the next length
    exactly when the suffixes behind their first bytes lie in different intervals of the
    last one. Only neighbours that are still together are looked at again, and only up to
    the separator, which is ``left`` bytes behind each start.
    """
    place = np.empty(len(order) + 1, np.int32)
    place[order] = np.arange(len(order))
    place[-1] = len(order)
    behind = place[order + 1]
    parted = np.concatenate([[True], heads[1:] != heads[:-1]])
    together = np.flatnonzero(~parted)
    before, after, last = behind[together - 1], behind[together], left[order[together]]
    interval = np.full(len(order) + 1, -1, np.int32)
    np.cumsum(parted, out=interval[:-1])
    for level in range(HEAD + 1, length + 1):
        new = interval[before] != interval[after]
        parted[together[new]] = True
        still = ~new & (last >= level)
        together, before, after, last = (x[still] for x in (together, before, after, last))
        np.cumsum(parted, out=interval[:-1])
    return interval[:-1]


def earliest_owners(fragments: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Who first has each string of the fragments: ``fragment, from, to, owner`` in runs.

    ``from`` and ``to`` bound the bytes that strings with the same earliest owner cover.
    """
    text = np.frombuffer(SEPARATOR.join(fragments) + SEPARATOR, np.uint8)
    sizes = np.array([len(f) for f in fragments])
    fragment = np.repeat(np.arange(len(fragments)), sizes + 1)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    order, heads = suffix_order(text)
    interval = equal_prefixes(order, heads, np.repeat(sizes, sizes + 1) - offset)
    whole = offset[order] + LENGTH <= sizes[fragment[order]]
    order, interval = order[whole], interval[whole]
    starts = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]]))
    owner = np.empty(len(text), np.int64)
    owner[order] = np.repeat(np.minimum.reduceat(owners[fragment[order]], starts),
                             np.diff(np.append(starts, len(order))))
    order.sort()
    fragment, offset, owner = fragment[order], offset[order], owner[order]
    starts = np.flatnonzero(np.concatenate(
        [[True], (fragment[1:] != fragment[:-1]) | (owner[1:] != owner[:-1])]))
    ends = np.append(starts[1:], len(order)) - 1
    return fragment[starts], offset[starts], offset[ends] + LENGTH, owner[starts]


def _merged(fragments: pd.DataFrame) -> pd.DataFrame:
    """One row for equal fragments, with the first and the last document that has them."""
    return fragments.groupby(["anchor", "digest"], sort=False, as_index=False).agg(
        {"fragment": "first", "first": "min", "last": "max"})


def _merge_before_shuffle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge equal fragments within a task, so that common passages move once for each task."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch.assign(first=batch["doc_id"], last=batch["doc_id"]))
        rows += len(batch)
        if rows >= MERGED_ROWS:
            yield _merged(pd.concat(waiting))
            waiting, rows = [], 0
    if waiting:
        yield _merged(pd.concat(waiting))


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Transform pieces of whole anchors from rows sorted by anchor."""
    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        rows = _merged(rows)
        at, start, end, owner = earliest_owners(rows["fragment"].tolist(), rows["first"].to_numpy())
        found = pd.DataFrame({"anchor": rows["anchor"].to_numpy()[at], "digest": rows["digest"].to_numpy()[at],
                              "from": start, "to": end, "owner": owner})
        return found[owner < rows["last"].to_numpy()[at]]

    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        anchors = batch["anchor"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        sizes = np.concatenate([[0], np.cumsum(batch["fragment"].map(len))])
        begin = 0
        for start in starts[1:].tolist():
            if sizes[start] - sizes[begin] >= PIECE_BYTES:
                yield settled(batch.iloc[begin:start])
                begin = start
        rest = batch.iloc[begin:]
    if rest is not None and len(rest):
        yield settled(rest)


def _cut_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, copy, spans in zip(batch["doc_id"], batch["text"], batch["copy"], batch["spans"]):
            data = (text or "").encode()
            if copy and len(data) >= LENGTH:
                merged = [(0, len(data))]
            else:
                merged = [] if spans is None else np.frombuffer(spans, np.int32).reshape(-1, 2).tolist()
            kept, at = sha256(), 0
            for start, end in merged:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((doc_id, len(data), sum(e - s for s, e in merged), len(merged), kept.hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _merge_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["spans"] = [np.array(merge_spans(list(zip(starts, ends))), np.int32).tobytes()
                          for starts, ends in zip(batch["starts"], batch["ends"])]
        yield batch[["doc_id", "spans"]]


def _beside(texts: DataFrame, table: DataFrame, bytes_: int | None, how: str) -> DataFrame:
    """Join texts with a table by ``doc_id``, without moving the texts if the table is small."""
    small = (bytes_ or 0) + 32 * table.count() <= BROADCAST_BYTES
    return texts.join(F.broadcast(table) if small else table, "doc_id", how)


def repeated_spans(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, copy, spans``: what earlier documents hold already, for those concerned.

    ``copy`` tells that the whole text is that of an earlier document. Otherwise ``spans``
    holds the byte ranges, in order and apart, as pairs of 32-bit numbers.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("key"))
    texts = saved(keyed.select("doc_id", "key", F.md5("text").alias("digest"),
                               F.octet_length("text").alias("bytes")), "text_keys")
    firsts = texts.groupBy("key", "digest").agg(F.min("doc_id").alias("first"))
    copies = (texts.join(firsts, ["key", "digest"]).where(F.col("doc_id") != F.col("first"))
              .select("doc_id", F.lit(True).alias("copy")))
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    groups = total // (CONTEXTS_PER_GROUP * BYTES_PER_CONTEXT) + 1
    shared = saved(shared_contexts(context_groups(keyed, groups), groups).join(firsts, "key")
                   .select(F.col("first").alias("doc_id"), "shared"), "shared_contexts")
    size = shared.agg(F.sum(F.octet_length("shared"))).first()[0]
    fragments = saved(_beside(documents.select("doc_id", "text"), shared, size, "inner").mapInPandas(
        _cut_fragments, "anchor long, fragment binary, doc_id long, start int")
        .withColumn("digest", F.xxhash64("fragment")), "fragments")
    fragments = spread_fragments(fragments, frequent)

    distinct = (fragments.select("anchor", "digest", "fragment", "doc_id").mapInPandas(
        _merge_before_shuffle, "anchor long, digest long, fragment binary, first long, last long")
                .repartition("anchor").sortWithinPartitions("anchor"))
    owners = distinct.mapInPandas(_settle, "anchor long, digest long, from int, to int, owner long")
    spans = (fragments.select("anchor", "digest", "doc_id", "start").join(owners, ["anchor", "digest"])
             .where(F.col("owner") < F.col("doc_id"))
             .groupBy("doc_id").agg(F.collect_list(F.col("start") + F.col("from")).alias("starts"),
                                    F.collect_list(F.col("start") + F.col("to")).alias("ends"))
             .mapInPandas(_merge_lists, "doc_id long, spans binary"))
    return saved(spans.withColumn("copy", F.lit(False)).unionByName(
        copies.withColumn("spans", F.lit(None).cast("binary"))),
        "repeated_spans")


def without_repeats(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row with ``doc_id, text``.

    All strings are judged on the texts as given. NULL texts count as empty, and texts below
    50 bytes keep everything. Ids have to be unique.
    """
    spans = repeated_spans(documents, frequent)
    size = spans.agg(F.sum(F.octet_length("spans"))).first()[0]
    return _beside(documents.select("doc_id", "text"), spans, size, "left").mapInPandas(
        _cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once text of earlier documents is removed."""
    return without_repeats(read_table(spark, data_dir, "documents"))
