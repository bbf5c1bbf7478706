"""Tell the language of texts from all there is to go by.

The text itself gives a likelihood for each language, from the runs of three bytes in it. A
page's markup may declare a language, which is right more often than not, and its host and
address suffix tell what to expect before reading. All are joined by Bayes' rule. How far to
trust a declaration, and what a host mostly holds, is counted over all rows: a host with few
texts leans on its suffix, and a rare suffix on the whole table.

The byte models are fitted on a bounded sample of texts of each known language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import saved
from wardflow.llm.urls import url_parts
from wardflow.session import read_table

SAMPLE = 8_000  # texts of each language
DRAW_BITS = 40
TABLE_BITS = 16
SURPRISE = 0.2  # runs of bytes overlap, so each counts as a fifth of an observation
LEANING = 20.0  # texts of its suffix that a host's own count is mixed with
DECLARED = r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)"
NOT_TEXT = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z0-9#]+;"


def byte_runs(data: np.ndarray) -> np.ndarray:
    """A number for each run of three bytes; white space and digits are all alike."""
    codes = np.where(data <= 0x40, 0x20, data | 0x20 * (data < 0x5B)).astype(np.uint32)
    value = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (value * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


def train_languages(known: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities of byte runs, from rows with ``doc_id, text, lang``.

    Of each language about ``sample`` rows, drawn by a hash of their ids, are counted, or all
    if it has fewer: a rare language keeps its model in a table of any size. Every run gets
    half a count more, so none is impossible.
    """
    known = known.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - DRAW_BITS)
    drawn = known.join(F.broadcast(sizes), "lang").where(
        draw * F.col("rows").cast("double") < float(sample << DRAW_BITS))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = np.frombuffer(" ".join(t or "" for t in texts).encode(), np.uint8)
                counts = np.bincount(byte_runs(data), minlength=1 << TABLE_BITS) if len(data) > 2 else []
                at = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "at": at, "n": np.asarray(counts)[at]})

    counts = (drawn.select("lang", "text").mapInPandas(run, "lang string, at int, n long")
              .groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), 1 << TABLE_BITS), 0.5)
    np.add.at(table, (np.searchsorted(languages, counts["lang"]), counts["at"]), counts["n"])
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(rows: DataFrame, models: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``evidence``, the log likelihood of the text in each language."""
    width = len(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            evidence = []
            for text in batch["text"]:
                data = np.frombuffer((text or "").encode(), np.uint8)
                evidence.append(models[:, byte_runs(data)].sum(axis=1) * SURPRISE
                                if len(data) > 2 else np.zeros(width))
            batch["evidence"] = [e.astype(float) for e in evidence]
            yield batch.drop(columns="text")

    kept = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInPandas(run, f"{schema}, evidence array<double>")


def _shares(logs: Column) -> Column:
    """Log values to shares of one."""
    top = F.array_max(logs)
    weights = F.transform(logs, lambda x: F.exp(x - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def _sums(width: int) -> Column:
    return F.array(*[F.sum(F.get("by_text", F.lit(i))) for i in range(width)])


def _leaning(counts: Column, parent: Column) -> Column:
    """Shares from counts that are mixed with ``LEANING`` texts of the parent's shares."""
    total = F.aggregate(counts, F.lit(LEANING), lambda a, b: a + b)
    return F.zip_with(counts, parent, lambda n, p: (n + LEANING * p) / total)


def identify(rows: DataFrame, languages: list[str]) -> DataFrame:
    """Add ``lang`` and ``probability`` to rows with ``host, suffix, declared, evidence``.

    NULL hosts and suffixes form one group each, and a missing declaration says nothing. A
    text without letters gets the language that its host makes most likely.
    """
    width = len(languages)
    rows = rows.withColumn("by_text", _shares(F.col("evidence")))
    # One row for each host, suffix and declaration: all later counts come from this table.
    groups = saved(rows.groupBy("host", "suffix", "declared").agg(_sums(width).alias("by_text")), "hosts")
    total = groups.agg(_sums(width)).first()[0] or []
    even = [(n or 0.0) + 1 for n in total]
    whole = F.array(*[F.lit(n / sum(even)) for n in even])
    suffixes = groups.groupBy("suffix").agg(_sums(width).alias("n")).select(
        F.col("suffix").alias("_suffix"), _leaning(F.col("n"), whole).alias("_parent"))
    hosts = (groups.groupBy("host", "suffix").agg(_sums(width).alias("n"))
             .join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix")))
             .select(F.col("host").alias("_host"), F.col("suffix").alias("_of"),
                     _leaning(F.col("n"), F.col("_parent")).alias("_prior")))
    # How often each language's texts carry a declaration, with one more text for each.
    declared = groups.where(F.col("declared").isNotNull()).groupBy("declared").agg(
        F.transform(F.arrays_zip(_sums(width).alias("n"), F.array(*map(F.lit, even)).alias("all")),
                    lambda x: (x["n"] + 1) / (x["all"] + width)).alias("_says")).withColumnRenamed(
        "declared", "_declared")
    said = F.coalesce("_says", F.array(*[F.lit(1.0)] * width))
    logs = F.zip_with(F.zip_with("evidence", "_prior", lambda e, p: e + F.log(p)), said,
                      lambda e, s: e + F.log(s))
    joined = (rows.join(hosts, F.col("host").eqNullSafe(F.col("_host"))
                        & F.col("suffix").eqNullSafe(F.col("_of")))
              .join(declared, F.col("declared") == F.col("_declared"), "left")
              .withColumn("_chances", _shares(logs)))
    best = F.array_max("_chances")
    names = F.array(*map(F.lit, languages))
    return joined.select(
        *[c for c in rows.columns if c not in ("evidence", "by_text")],
        F.get(names, (F.array_position("_chances", best) - 1).cast("int")).alias("lang"),
        best.alias("probability"))


def page_rows(pages: DataFrame) -> DataFrame:
    """Pages as rows to identify: readable text, host, address suffix and declared language."""
    host = url_parts()[0]
    return pages.select(
        "page_id", F.regexp_replace("html", NOT_TEXT, " ").alias("text"), host.alias("host"),
        F.regexp_extract(host, r"\.([^.:]+)(:\d*)?$", 1).alias("suffix"),
        F.nullif(F.lower(F.regexp_extract("html", DECLARED, 1)), F.lit("")).alias("declared"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page and every document.

    Documents have no markup or address; their source takes the place of the host.
    """
    documents = read_table(spark, data_dir, "documents")
    languages, models = train_languages(documents)
    pages = page_rows(read_table(spark, data_dir, "pages"))
    texts = documents.select("doc_id", "text", F.col("source").alias("host"))
    rows = saved(text_evidence(texts.unionByName(pages, allowMissingColumns=True), models), "evidence")
    return identify(rows, languages).select("doc_id", "page_id", "lang", "probability", "declared")
