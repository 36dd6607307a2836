"""Each step of the corpus pipeline on rows without ids, repeated rows and empty tables (texts made up for the tests)."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(3, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(90, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def texts_of(df) -> list:
    return sorted(r["text"] for r in df.collect())


@pytest.mark.parametrize("name,step", pipeline.STAGES, ids=[n for n, _ in pipeline.STAGES])
def test_steps_take_an_empty_table(spark, data_dir, name, step):
    assert step(spark, table(spark, []), data_dir).count() == 0


def test_quality_judges_each_row_by_its_own_text(spark, data_dir):
    good, bad = prose(1), "too short"
    rows = [(None, good, "a"), (None, bad, "a"), (5, good, "a"), (5, bad, None), (6, None, "a")]
    assert texts_of(pipeline.keep_quality(spark, table(spark, rows), data_dir)) == [good, good]


def test_one_of_each_class_stays_whatever_the_ids(spark, data_dir):
    same, other = prose(1), prose(2)
    rows = [(None, same, "a"), (None, same, "a"), (5, same, "b"), (5, same, "b"), (5, other, None)]
    assert texts_of(pipeline.keep_distinct(spark, table(spark, rows), data_dir)) == sorted([same, other])


def test_leaks_go_and_their_namesakes_stay(spark, data_dir):
    clean, leak = prose(1), f"{prose(2)} {prose(90, 40)} {prose(3)}"
    rows = [(None, clean, "a"), (None, leak, "a"), (5, clean, "a"), (5, leak, "a"), (6, "", None)]
    assert texts_of(pipeline.keep_uncontaminated(spark, table(spark, rows), data_dir)) == ["", clean, clean]


def test_mixed_texts_are_unbroken_parts_and_shards_hold_all(spark, data_dir):
    rows = [(None if i % 3 else 7, prose(i, 900), f"s{i % 2}") for i in range(40)]
    mixed = pipeline.mix(spark, table(spark, rows), data_dir)
    found = texts_of(mixed)
    assert found and all(any(part in text for _, text, _ in rows) for part in found)
    assert sum(len(t.split()) for t in found) == pytest.approx(1.5 * 40 * 900, rel=0.02)
    sharded = pipeline.shard(spark, mixed, data_dir)
    assert texts_of(sharded) == found
    assert sharded.select("shard", "slot").distinct().count() == len(found)
