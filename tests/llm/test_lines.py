"""Dropping lines that many documents hold, against a plain scan of rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from wardflow.llm.lines import keep_bitmaps, kept_lines, line_bitmaps

WHITE_SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
rng = random.Random(3)


def made_up_texts() -> list:
    menu = ["Home | About | Contact us", "© 2020 ÉCOLE des champs, tous droits", "short line"]
    own = [" ".join(rng.choices("abcdefgh", k=15)) for _ in range(200)]
    texts = ["\n".join(rng.choices(menu + own, k=rng.randint(1, 9))) for _ in range(60)]
    return [None, "", "\n", "\n\n" + menu[0], *texts, menu[0].upper() + "\r\n\t" + menu[1], menu[1].lower(),
            "\n".join(own[i % 200] for i in range(400)), "x" * 20_000, "x" * 20_000, "x" * 20_000]


def without_common_lines(texts: dict) -> dict:
    held = defaultdict(set)
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    keys = {i: [line.strip(WHITE_SPACE).translate(LOWER) for line in own] for i, own in lines.items()}
    for i, own in keys.items():
        for key in own:
            held[key].add(i)
    return {i: "\n".join(line for line, key in zip(lines[i], keys[i])
                         if len(key) < 20 or len(held[key]) < 3 or max(held[key]) == i) for i in texts}


def test_common_lines_stay_in_their_last_document_only(spark):
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()],
                                 "doc_id long, text string, key string, position int")
    found = docs.join(line_bitmaps(docs), "doc_id", "left").select(
        "doc_id", kept_lines(F.col("text"), F.col("keep")))
    assert {r[0]: r[1] for r in found.collect()} == without_common_lines(texts)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    line = "a line that is long enough"
    rows = [(1, line), (1, line), (2, line), (None, line), (3, "other\n" + line)]
    found = {r.doc_id: r.keep for r in line_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [-2], 2: [-2]}
    assert line_bitmaps(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bitmaps_cover_distant_lines(spark):
    dropped = spark.createDataFrame([(1, 0), (1, 63), (1, 300), (2, 64)], "doc_id long, position int")
    text = "\n".join(map(str, range(400)))
    kept = {r[0]: r[1].split("\n") for r in keep_bitmaps(dropped).select(
        "doc_id", kept_lines(F.lit(text), F.col("keep"))).collect()}
    assert kept == {1: [str(i) for i in range(400) if i not in (0, 63, 300)],
                    2: [str(i) for i in range(400) if i != 64]}
