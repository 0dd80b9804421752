"""The corpus jobs on small made-up texts, against brute force where a result can be stated exactly."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from treeline.llm import (
    decontaminate, html_text, line_dedup, near_dedup, page_language, quality_classifier, quality_rules,
    shingles, source_mix, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate string"
LABELS = "doc_id long, quality int, toxic int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 200)
    near = base.split()
    near[20] = "changed"
    shared = prose(2, 70)
    return {1: base, 2: base, 3: " ".join(near), 4: prose(3, 90) + " " + shared, 5: shared + " " + prose(4, 90),
            6: None, 7: "", 8: "two words", 9: "Two\tWORDS", 10: prose(5, 3000), 11: "\n \n", 12: "$$$ ### " * 100}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "web" if i % 3 else None, None if t is None else len(t), "own") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def sets(text: str | None) -> set:
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_shingle_sets_match_plain_python(texts):
    import pyarrow as pa
    rows = list(texts.values())
    sizes = [n for _, _, data, offsets in shingles.text_slices(pa.array(rows)) for n in np.diff(shingles.shingle_sets(data, offsets)[1])]
    assert sizes == [len(sets(t)) for t in rows]


def test_near_duplicates(docs, none, texts):
    got = near_dedup.near_duplicates(docs).collect()
    component = {r.doc_id: r.component_id for r in got}
    assert len(got) == docs.count() and component[2] == component[3] == 1 and component[9] == 8
    assert all(component[i] == i for i in (1, 4, 5, 6, 7, 8, 10, 11))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(sets(t)) for i, t in texts.items()}
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_duplicates_of_a_large_group_match_all_pairs(spark):
    """Many edited copies of one text: some are linked only through others, some not at all."""
    rng, base = random.Random(7), prose(8, 120).split()
    made = {}
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(120), rng.choice([0, 1, 2, 3, 4, 6, 8])):
            copy[at] = f"edit{rng.random()}"
        made[i] = " ".join(copy)
    owner, held = {i: i for i in made}, {i: sets(t) for i, t in made.items()}
    for _ in made:
        for i in made:
            linked = [owner[j] for j in made if 100 * len(held[i] & held[j]) >= 75 * len(held[i] | held[j])]
            owner[i] = min(linked)
    got = near_dedup.near_duplicates(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == owner


def test_contamination_matches_every_window(spark, docs, none):
    quote = " ".join(prose(3, 90).split()[10:40])
    benchmark = spark.createDataFrame([(1, quote.upper()), (2, "two, words!"), (3, None), (4, prose(99, 30))], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contamination(docs, benchmark).collect()}
    assert (got[4].n_hit, got[4].items, got[4].contaminated) == (30, ["1"], True)
    assert (got[8].n_hit, got[8].items) == (2, ["2"]) and got[9].contaminated
    assert not any(got[i].n_hit for i in (1, 3, 5, 6, 7, 10, 11, 12)) and got[6].n_words == 0
    assert decontaminate.contamination(none, benchmark).count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_quality_statistics_and_verdicts(docs, none):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert got[1].kept and got[10].kept and got[6].base_failed and got[8].base_failed and got[12].base_failed
    assert (got[12].n_words, got[12].n_symbols, got[12].n_repeat_words) == (200, 600, 200)
    assert quality_rules.judge_documents(none).count() == 0


def test_line_dedup_keeps_the_first_occurrence(spark, none):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\nc\nd\ny"), (3, "a\nb"), (4, None), (5, "a\nb\nc\nd"), (5, "a\nb\nc\nd")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == [(1, "a\nb\nc\nd"), (2, "x\n\ny"), (3, "a\nb"), (4, ""), (5, ""), (5, "")]
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies, many.</div><article><h1>Big &amp; new</h1><p>First, a <b>bold</b>\n word."
            "<p>Second &eacute;.</p><div class=comments><p>Nice, post, really, great, stuff</p></div></article>"
            "<aside>More, more, more</aside><footer>&copy; us</footer></body></html>")
    assert html_text.main_text(page) == "Big & new\nFirst, a bold word.\nSecond é."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<p"), (4, "w", "plain")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in html_text.extract_text(rows).collect()} == {1: 39, 2: 0, 3: 2, 4: 5}
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_main_text_keeps_short_sections_and_headings_beside_the_longest():
    long = "".join(f"<p>{prose(i, 60)}, and, so, on</p>" for i in range(5))
    page = (f"<body><div class=menu>Home</div><div><h2>A heading</h2><div><div>{long}</div></div><h3>The end</h3>"
            f"<div><p>{prose(9, 12)}</p></div><div><a href=/1>One link</a> <a href=/2>Another link</a></div></div></body>")
    got = html_text.main_text(page).split("\n")
    assert got == ["A heading", *[f"{prose(i, 60)}, and, so, on" for i in range(5)], "The end", prose(9, 12)]


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up ratings: 'awful' marks toxic texts and '!!' junk."""
    texts = [(i, prose(i, 60) + (" awful" if i % 4 == 0 else "") + (" loud!!" if i % 4 == 1 else "")) for i in range(400)]
    labels = [(i, int(i % 4 != 1), int(i % 4 == 0)) for i in range(0, 200)] + [(None, 1, 0), (5000, None, None)]
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, LABELS)


def test_classifiers_on_held_out_texts(rated):
    docs, labels = rated
    toxic = toxicity.rate_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label"))).where("toxic").collect()
    assert {r.doc_id for r in toxic} == {i for i in range(400) if i % 4 == 0}
    poor = quality_classifier.grade_quality(docs, labels.select("doc_id", F.col("quality").alias("label"))).where("not kept").collect()
    assert {r.doc_id for r in poor} == {i for i in range(400) if i % 4 == 1}
    unrated = toxicity.rate_toxicity(docs, labels.limit(0).select("doc_id", F.col("toxic").alias("label")))
    assert unrated.where("toxic").count() == 0 and unrated.count() == 400


def test_rates_meet_their_targets(rated):
    docs, labels = rated
    mixed = source_mix.mix_to_targets(docs, source_mix.label_domains(labels), {"plain": 0.8, "junk": 0.1, "toxic": 0.1})
    total = F.sum(F.col("rate") * F.col("n_tokens"))
    shares = mixed.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.get("chances", F.lit(k))) / total for k in range(3)]).first()
    assert list(shares) == pytest.approx([0.8, 0.1, 0.1], abs=0.02) and mixed.where("rate < 0").count() == 0


def test_page_languages(spark):
    docs = spark.createDataFrame([("en", "the cat and the dog " * 20), ("de", "der hund und die katze " * 20), (None, "x")], "lang string, text string")
    pages = spark.createDataFrame([(1, "http://a.example/1", "<p>the dog and the cat"), (2, "http://b.example/1", "<html lang=en><p>die katze und der hund"),
                                   (3, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in page_language.identify(pages, docs).collect()}
    assert got[1] == "en" and got[2] == "de" and len(got) == 3
    assert {r.lang for r in page_language.identify(pages, docs.limit(0)).collect()} == {"und"}


def test_pipeline_stages_keep_clean_documents(spark, docs, none, tmp_path):
    spark.createDataFrame([(1, prose(3, 90))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (10, 1, 0)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in got.collect()) == [1, 5, 10]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0


def test_pipeline_stages_tell_texts_without_an_own_id_apart(spark, tmp_path):
    junk, quote, copied = "two words", prose(31, 90), prose(32, 90)
    rows = [(None, junk), (None, quote), (None, copied), (None, copied), (None, prose(33, 90)), (None, prose(34, 90)),
            (7, junk), (7, quote + " more"), (7, prose(35, 90)), (7, prose(36, 90)), (8, copied + " end")]
    table = spark.createDataFrame([(i, t, "en", "web", len(t), "own") for i, t in rows], SCHEMA)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, quote)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(8, 1, 0)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(None, prose(33, 90)), (None, prose(34, 90)), (7, prose(35, 90)), (7, prose(36, 90)),
                                           (8, copied + " end")], key=str)
