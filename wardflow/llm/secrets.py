"""Find secrets in texts: known forms by pattern, others by how random they look.

Passwords and keys that no pattern knows still differ from words and identifiers in how
their characters follow each other. Two Markov models of character pairs, one of random
strings and one of ordinary identifiers, are counted from labelled samples of the texts
themselves; a long string that the first explains much better is taken for a secret.

Everything runs as built-in expressions. Only the pair counts of the alphabet reach the
driver, at most 64 x 64 for each model.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import is_drawn, saved
from wardflow.session import read_table


class Form(NamedTuple):
    """A known form of secrets; matches with fewer than ``least`` characters in ``group`` drop out."""

    kind: str
    pattern: str
    group: int
    least: int


# The two one-part forms take whole runs of their characters, so that asking for the
# least length in the pattern finds the same matches as dropping short ones afterwards.
FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Form("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{8,}(?![A-Za-z0-9+/_=-])"
SPANS = "array<struct<start: int, rank: int, end: int, score: double>>"
TRAINING_DOCUMENTS = 20_000
BLOCK_MATCHES = 256
LEANING = 10.0  # pairs from the whole model that each character's own are mixed with
LEAST_SCORE = 12.0  # natural log of how much better the model of random strings explains it


def find_spans(text: Column, pattern: str, rank: int, group: int = 0, least: int = 0,
               score=None) -> Column:
    """All matches as ``start, rank, end, score``, in code points; the end is exclusive.

    Positions are the summed lengths of the matches and of the pieces between them. They are
    summed in blocks of matches first, since adding to a list copies it: texts with very many
    matches would take time by the square of their number.
    """
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.array().cast(SPANS)

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        points = score(part["value"]) if score else F.lit(None).cast("double")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        points.alias("score"))
        fits = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(fits, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), s["rank"].alias("rank"),
            (s["end"] + done["at"]).alias("end"), s["score"].alias("score")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["spans"], moved).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    def in_blocks(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_MATCHES))
        blocks = F.transform(firsts, lambda i: F.aggregate(F.slice(parts, i, BLOCK_MATCHES), begin, step))
        return F.aggregate(blocks, begin, add_block, lambda done: done["spans"])

    # A list of one element gives the matches a name, so that they are searched for once.
    found = F.get(F.transform(F.array(matches), in_blocks), 0)
    return F.when(text.rlike(pattern), found).otherwise(none)


def train_models(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio of each character pair, random strings against identifiers.

    The samples come from about ``training_documents`` texts, drawn by a hash of their
    ids: what the known forms find is random, longer words outside them are ordinary.
    A character with few samples leans on how common each next character is overall, and half
    a count is added to these, so a model without samples is uniform.
    """
    text = F.col("text")
    secrets = F.concat(*[F.regexp_extract_all(text, F.lit(f.pattern), F.lit(f.group)) for f in FORMS])
    words = F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))
    samples = (documents.where(is_drawn("doc_id", documents.count(), training_documents))
               .select(F.explode(F.array(F.struct(F.lit(True).alias("random"), secrets.alias("strings")),
                                         F.struct(F.lit(False).alias("random"), words.alias("strings"))))
                       .alias("sample"))
               .select("sample.random", F.explode("sample.strings").alias("string")))
    letters = F.split("string", "")
    pairs = (samples.where(F.length("string") >= 8)
             .select("random", F.explode(F.zip_with(
                 letters, F.slice(letters, 2, F.greatest(F.size(letters) - 1, F.lit(0))),
                 lambda a, b: F.concat(a, b))).alias("pair"))
             .where(F.col("pair").rlike("^[A-Za-z0-9+/]{2}$")))
    counts = {(row["random"], row["pair"]): row["count"]
              for row in pairs.groupBy("random", "pair").count().collect()}

    def chances(random: bool) -> dict[str, list[float]]:
        common = [sum(counts.get((random, first + second), 0) for first in ALPHABET) + 0.5
                  for second in ALPHABET]
        rows = {first: [counts.get((random, first + second), 0) + LEANING * n / sum(common)
                        for second, n in zip(ALPHABET, common)] for first in ALPHABET}
        return {first: [log(n / sum(row)) for n in row] for first, row in rows.items()}

    secret, ordinary = chances(True), chances(False)
    return [a - b for first in ALPHABET for a, b in zip(secret[first], ordinary[first])]


def _numbers(values: list) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",")


def randomness(model: list[float]):
    """Scores a string by the summed log-likelihood ratio of its character pairs.

    Pairs with a character outside the alphabet, such as ``_`` or ``-``, say nothing.
    """
    places = _numbers([ALPHABET.find(chr(c)) for c in range(128)]).cast("array<int>")
    ratios = _numbers([round(r, 4) for r in model]).cast("array<double>")

    def score(string: Column) -> Column:
        codes = F.transform(F.split(string, ""), lambda c: F.get(places, F.ascii(c)))

        def add(done: Column, code: Column) -> Column:
            known = (done["last"] >= 0) & (code >= 0)
            ratio = F.when(known, F.get(ratios, done["last"] * len(ALPHABET) + code)).otherwise(0.0)
            return F.struct(code.alias("last"), (done["sum"] + ratio).alias("sum"))

        return F.aggregate(codes, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), add,
                           lambda done: done["sum"])

    return score


def scan(documents: DataFrame, model: list[float], least_score: float = LEAST_SCORE) -> DataFrame:
    """Add ``base_spans`` (known forms) and ``random_spans`` to rows with a ``text``.

    Random-looking strings count only where no known form overlaps them. NULL and empty
    texts have no spans. Other columns pass through.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.withColumn("base_spans", F.array_sort(F.concat(*[
        find_spans(text, f.pattern, rank, f.group, f.least) for rank, f in enumerate(FORMS)])))
    strings = find_spans(text, STRING, len(FORMS), score=randomness(model))
    return found.withColumn("random_spans", F.filter(
        strings, lambda s: (s["score"] >= least_score) & ~F.exists(
            F.col("base_spans"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(f.kind) for f in FORMS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by the mask.

    Spans are worked through in blocks, each on its own piece of the text: to find a place in a
    text, and to add to a list, takes time by the length of either.
    """
    def replace_in(piece: Column, done: Column, block: Column) -> Column:
        def step(inner: Column, span: Column) -> Column:
            gap = F.substring(piece, inner["at"] - done["at"] + 1, span["start"] - inner["at"])
            fresh = span["start"] >= inner["at"]
            return F.struct(F.greatest(inner["at"], span["end"]).alias("at"),
                            F.when(fresh, F.concat(inner["out"], F.array(F.concat(gap, F.lit(mask)))))
                            .otherwise(inner["out"]).alias("out"))

        return F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("out")), step)

    def add_block(done: Column, block: Column) -> Column:
        end = F.array_max(F.transform(block, lambda s: s["end"]))
        piece = F.substring(text, done["at"] + 1, end - done["at"])
        # Lists of one element give the piece and its result a name, so that each is made once.
        made = F.transform(F.array(piece), lambda p: replace_in(p, done, block))
        return F.get(F.transform(made, lambda m: F.struct(
            m["at"].alias("at"),
            F.concat(done["out"], F.array(F.array_join(m["out"], ""))).alias("out"))), 0)

    def in_blocks(ordered: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(ordered), F.lit(BLOCK_MATCHES))
        return F.aggregate(
            F.transform(firsts, lambda i: F.slice(ordered, i, BLOCK_MATCHES)),
            F.struct(F.lit(0).alias("at"), none.alias("out")), add_block,
            lambda done: F.concat(F.array_join(done["out"], ""),
                                  F.substring(text, done["at"] + 1, F.length(text))))

    none = F.array().cast("array<string>")
    return F.when(F.size(spans) == 0, text).otherwise(
        F.get(F.transform(F.array(F.array_sort(spans)), in_blocks), 0))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(documents, train_models(documents)).select("doc_id", "base_spans", "random_spans")
    # A second parameter of the lambda, defaults included, would be the place in the list.
    counts = [F.size(F.filter("base_spans", lambda s: s["rank"] == rank)).cast("long")
              .alias(f"n_{form.kind}") for rank, form in enumerate(FORMS)]
    return saved(found, "secrets").select(
        "doc_id", *counts, F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base_spans", "random_spans"))).alias("spans"))
