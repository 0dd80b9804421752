"""Repeated lines and phrases against plain Python, on made-up texts that repeat themselves."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from treeline.llm.line_dedup import drop_repeated_lines
from treeline.llm.quality_rules import text_statistics


def cut(docs: list[tuple[int, str]]) -> dict[int, tuple[str, int]]:
    """Remove later occurrences of any three lines in a row; a first occurrence keeps its lines from repeats of its own document."""
    lines = {i: [(n, x) for n, x in enumerate(text.split("\n")) if x.strip()] for i, text in docs}
    places: dict[tuple, list[tuple[int, list[int]]]] = {}
    for i in sorted(lines):
        for k in range(len(lines[i]) - 2):
            run = lines[i][k:k + 3]
            places.setdefault(tuple(x for _, x in run), []).append((i, [n for n, _ in run]))
    removed, kept = {i: set() for i in lines}, {i: set() for i in lines}
    for (first, covers), *later in places.values():
        for i, more in later:
            removed[i] |= set(more)
            if i == first:
                kept[i] |= set(covers)
    gone = {i: removed[i] - kept[i] for i in removed}
    return {i: ("\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone[i]), len(gone[i])) for i, text in docs}


def test_lines_match_plain_python(spark):
    rng = random.Random(10)
    docs = [(1, "a\na\na\na\na"), (2, "b\nc\nb\nc\nb\nc\nb\nc"), (3, "a\na\na\na"), (4, "\n\nq\n \nq\nq\nq")]
    docs += [(i, "\n".join(rng.choice(["x", "y", "z", "", f"own {i}"]) for _ in range(rng.randint(0, 14)))) for i in range(5, 60)]
    rows = [(i, text, i) for i, text in docs]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_removed long")).collect()
    want = cut(docs)
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == want
    assert [want[i][0] for i in (1, 2, 3)] == ["a\na\na", "b\nc\nb\nc", ""]


def repeats(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places: dict[tuple, list[int]] = {}
    for k in range(len(words) - 2):
        places.setdefault(tuple(words[k:k + 3]), []).append(k)
    return len({k + d for found in places.values() if len(found) > 1 for k in found for d in range(3)})


def test_repeated_phrases_match_plain_python(spark):
    rng = random.Random(11)
    texts = ["", "a a", "a a a", "a a a a", *[" ".join(rng.choice("abcdefg") for _ in range(rng.randint(3, 60))) for _ in range(50)]]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", text_statistics(F.col("text")).alias("s")).collect()
    assert [r.s.n_repeat_words for r in got] == [repeats(r.text) for r in got]


@pytest.mark.parametrize("n", [3_000_000])
def test_a_very_long_text_of_different_words_repeats_nothing(spark, n):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda x: x.cast("string")), " ")
    s = spark.range(1).select(text_statistics(text).alias("s")).first().s
    assert (s.n_words, s.n_repeat_words) == (n, 0)
