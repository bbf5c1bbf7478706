"""Each stage of the corpus pipeline on small tables with odd rows, made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, size string, "
           "key string, `row` string, spans string, class_id string")
rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(900)]
SECRET = "password=madeup12345"


def sentence(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def rows(spark, texts: dict, source="s"):
    """Documents with more columns, named as the stages name their own."""
    return spark.createDataFrame(
        [(i, t, None, source, None, "a", "b", "c", "d", None) for i, t in texts.items()], COLUMNS)


@pytest.fixture(scope="module")
def item() -> str:
    return sentence(40)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, item) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)] + [(None, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def kept(stage, spark, docs, tables) -> dict:
    found = stage(spark, docs, tables)
    assert found.columns[:len(docs.columns)] == docs.columns
    assert found.select(docs.columns).dtypes == docs.dtypes
    return {r["doc_id"]: r for r in found.collect()}


def test_toxic_texts_go_and_clean_ones_stay(spark, tables):
    texts = {i: sentence(60) + (" nastyword" if i % 4 == 0 else "") for i in range(320)}
    found = kept(pipeline.drop_toxic, spark, rows(spark, texts | {900: None, 901: ""}), tables)
    assert set(found) == {i for i in texts if i % 4} | {900, 901}


def test_one_text_of_each_group_stays(spark, tables):
    base = sentence(200)
    near = base.rsplit(" ", 3)[0] + " new end here"
    texts = {3: base, 5: near, 6: base, 7: sentence(200), 8: None, 9: None, 10: "", 11: "short", 12: sentence(9)}
    found = kept(pipeline.keep_one_of_each, spark, rows(spark, texts), tables)
    assert 3 in found and not {5, 6} & set(found) and {7, 11, 12} <= set(found)


def test_texts_with_benchmark_items_go(spark, tables, item):
    words = item.split()
    turned = " ".join(words[20:] + words[:20]).upper()
    texts = {1: sentence(30) + " " + item, 2: turned, 3: sentence(90), 4: None, 5: "", 6: " ".join(words[:8])}
    assert set(kept(pipeline.drop_leaks, spark, rows(spark, texts), tables)) == {3, 4, 5, 6}


def test_secrets_are_masked_and_every_text_stays(spark, tables):
    texts = {1: f"é {SECRET} end", 2: None, 3: "", 4: "nothing here"}
    found = kept(pipeline.mask_secrets, spark, rows(spark, texts), tables)
    assert {i: r["text"] for i, r in found.items()} == texts | {1: "é [secret] end"}
    assert found[1]["n_chars"] == len("é [secret] end") and found[1]["size"] == "a"


def test_mix_keeps_what_it_takes(spark, tables):
    docs = rows(spark, {i: sentence(50) for i in range(40)}, "a").unionByName(
        rows(spark, {i: sentence(50) for i in range(40, 80)}, None)).unionByName(
        rows(spark, {90: None, 91: ""}, "empty"))
    found = kept(pipeline.mix_sources, spark, docs, tables)
    assert 0 < len(found) <= 80 and not {90, 91} & set(found)
    assert sum(r["taken"] for r in found.values()) == pytest.approx(4_000, abs=2)


@pytest.mark.parametrize("name,stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_stages_take_empty_tables(spark, tables, name, stage):
    assert kept(stage, spark, rows(spark, {1: ""}).limit(0), tables) == {}
