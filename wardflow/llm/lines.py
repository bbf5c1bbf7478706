"""Drop lines that many documents hold, such as menus and licence notes, but for one copy.

A line is known by its key: the line without white space at its ends, A-Z in lower case. A key
of at least 20 characters that at least 3 documents hold loses all its lines except those in the
document with the greatest id.

Only hashes of the keys are moved. They are dealt into ranges and sorted, within a key by
document and position, so that one pass over a range meets the document that keeps its lines
first. The few keys that hold a large share of all lines would fill a range alone. They are
found beforehand, and their documents are counted by aggregates that combine before the
shuffle. What comes out is a bitmap for each document that loses lines, not its text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import saved
from wardflow.session import read_table

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
FREQUENT_KEYS = 1_000
BITS = 64
WHITE_SPACE = " \t\n\x0b\f\r"
KEY = ["key", "key2"]


def text_lines(text: Column) -> Column:
    """The lines of a text; one empty line for NULL."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z (and no other letters) in lower case."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def keyed_lines(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, position`` and a 128-bit hash (``key, key2``) of every line that is long enough."""
    lines = (documents.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
             .select("doc_id", "position", line_key(F.col("line")).alias("line")))
    return lines.where(F.length("line") >= min_length).select(
        "doc_id", "position", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"))


def repeated_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, position`` of the lines to drop; ``lines`` comes from ``keyed_lines``, stored.

    A key outside the frequent ones holds less than about a 900th of all lines.
    """
    top = lines.select(F.expr(f"approx_top_k(key, {FREQUENT_KEYS})").alias("top"))
    frequent = F.broadcast(top.select(F.explode("top.item").alias("key")))

    holders = (lines.join(frequent, "key").groupBy(*KEY)
               .agg(F.count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("keeper"))
               .where(F.col("n_documents") >= min_documents))
    from_frequent = lines.join(F.broadcast(holders), KEY).where(F.col("doc_id") < F.col("keeper"))

    order = [*KEY, F.desc("doc_id"), "position"]
    ranges = lines.join(frequent, "key", "left_anti").repartitionByRange(*KEY).sortWithinPartitions(*order)
    same_key = Window.partitionBy(*KEY)
    ranked = ranges.withColumn("holder", F.dense_rank().over(same_key.orderBy(F.desc("doc_id"))))
    others = (ranked.withColumn("n_documents", F.max("holder").over(same_key))
              .where((F.col("holder") > 1) & (F.col("n_documents") >= min_documents)))
    return from_frequent.select("doc_id", "position").unionByName(others.select("doc_id", "position"))


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """``doc_id, keep``: a bit for each line of the documents that lose some, 1 if it stays.

    Bit ``i`` of a document is bit ``i % 64`` of number ``i / 64``. Numbers after the last
    dropped line are left out: all lines there stay.
    """
    bit = F.expr(f"shiftleft(1L, position % {BITS})")
    words = (dropped.groupBy("doc_id", F.expr(f"position div {BITS}").cast("int").alias("place"))
             .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "bits"))).alias("words")))

    def with_gap(word: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("words", i - 1)["place"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["place"] - before - 1),
                        F.array(word["bits"]))

    return words.select("doc_id", F.flatten(F.transform("words", with_gap)).alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The text without the lines that its bitmap drops; all of it where the bitmap is NULL."""
    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.get(keep, F.shiftright(i, 6)), F.lit(-1).cast("long"))
        return F.getbit(word, i.bitwiseAND(BITS - 1)) == 1

    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.filter(text_lines(text), stays), "\n"))


def line_bitmaps(documents: DataFrame, min_length: int = MIN_LENGTH,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, keep`` of every document in ``documents`` (``doc_id, text``) that loses lines.

    Rows with the same id count as one document. Rows without an id lose nothing and do not count.
    """
    lines = saved(keyed_lines(documents, min_length), "lines")
    return saved(keep_bitmaps(repeated_lines(lines, min_documents)), "line_bitmaps")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text that is left."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text, keep = F.col("text"), F.col("keep")
    zeros = F.aggregate("keep", F.lit(0), lambda n, word: n + BITS - F.bit_count(word))
    # The bitmaps grow with the corpus, so both sides are sorted by id at every size.
    return documents.join(line_bitmaps(documents).hint("merge"), "doc_id", "left").select(
        "doc_id", F.size(text_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(zeros, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_lines(text, keep), 256).alias("kept_sha256"))
