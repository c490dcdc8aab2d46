"""Every stage of the corpus pipeline on made-up documents, odd rows included."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the link at this station was steady on most days and slow after rain in spring while crews checked each mast".split()
KEY = "AKIA" + "Q7" * 8  # made up


def prose(i: int) -> str:
    draw = random.Random(i)
    return " ".join(draw.choice(WORDS) for _ in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "en", f"s{i % 3}") for i in range(60)]
    rows += [(100, None, "en", "s1"), (101, "", None, None), (102, "too short", "en", "s1"), (None, prose(200), "en", None), (None, prose(201), None, "s2")]
    rows += [(103, f"{prose(300)} key {KEY} end", "en", "s0"), (3, prose(3), "en", "s0"), (104, prose(5), "en", "s2")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)


def texts(df):
    return sorted((str(r.doc_id), r.text) for r in df.collect())


def test_quality_drops_only_rejected_documents(spark, docs):
    kept = pipeline.keep_good(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts(kept) == texts(docs.where("length(text) > 20"))


def test_one_of_each_group_of_copies_stays(spark, docs):
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    found = [r.text for r in kept.where("text <> ''").collect()]
    assert kept.columns == docs.columns and len(found) == len(set(found))
    assert kept.where("doc_id = 3").count() == 1 and kept.where("doc_id = 104").count() == 0
    assert kept.where("text IS NULL OR text = ''").count() == 1


def test_secrets_are_masked_and_all_documents_stay(spark, docs):
    masked = pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns
    assert texts(masked) == sorted((i, t and t.replace(KEY, "[SECRET]")) for i, t in texts(docs))
    assert masked.where(f"text LIKE '%{KEY}%'").count() == 0 and masked.count() == docs.count()
    assert masked.where("n_chars <> length(text)").count() == 0


def test_mix_takes_whole_rows_up_to_twice(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    before = {str(tuple(r)) for r in docs.collect()}
    counts = mixed.groupBy(*mixed.columns).count().collect()
    assert mixed.columns == docs.columns and {str(tuple(r)[:-1]) for r in counts} <= before
    # Only the row that is there twice may come four times.
    assert all(r["count"] <= (4 if r.doc_id == 3 else 2) for r in counts)
    assert mixed.where("text IS NULL OR text = ''").count() <= 4


def test_stages_take_an_empty_table(spark, docs):
    empty = docs.limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
    assert pipeline.encode_texts(spark, docs, "").count() == docs.count()
