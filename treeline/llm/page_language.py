"""Language of web pages by fusing several kinds of evidence.

1. Text: how likely the page's main text is under each language's three-byte
   statistics, which are counted over all documents of known language.
2. Markup: what the page's ``lang`` attribute turned out to mean on other pages.
3. Address: how the languages are spread over the other pages of the same host,
   smoothed towards its top-level domain, and that towards all pages.

Evidence 2 and 3 are sums over pages of the text-only result, so a wrongly set
attribute or a mixed host carries little weight. They are combined by Bayes'
rule. A page's own text is taken out of its host's sums.

Only sums per language cross the network; a host may own any share of the pages.

Defined results: a null or empty page is judged by its address alone; a null or
malformed address counts as one unnamed host; documents without a language are
ignored, and without any known language the result is ``und``; repeated rows
count each and get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm import shingles
from treeline.llm.html_text import main_text
from treeline.llm.sizes import small
from treeline.llm.wordexpr import bind
from treeline.operators.shipping import ship_module
from treeline.session import checkpoint_root

CELLS = 1 << 16
# Neighbouring byte triples overlap, so each counts for less than one independent sign.
TRUST = 0.2
# So many pages' worth of the wider group stand behind every host, domain and attribute.
PRIOR_PAGES = 5.0


def triples(data: np.ndarray) -> np.ndarray:
    """Hashed three-byte runs, A-Z lower-cased; two fewer than bytes."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    return ((low[:-2] * np.uint32(40503) + low[1:-1] * np.uint32(2671) + low[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column("lang").dictionary_encode()
        names, number = codes.dictionary, codes.indices.to_numpy(zero_copy_only=False)
        total = np.zeros(len(names) * CELLS, np.int64)
        for row, end, data, offsets in shingles.text_slices(batch.column("text")):
            if len(data) > 2:
                owner = np.repeat(number[row:end].astype(np.int64), np.diff(offsets))
                inside = np.ones(len(data), bool)
                for back in (1, 2):
                    inside[np.maximum(offsets[1:] - back, 0)] = False
                total += np.bincount((owner[:-2] * CELLS + triples(data))[inside[:-2]], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(seen // CELLS)), pa.array((seen % CELLS).astype(np.int32)),
                                          pa.array(total[seen])], names=["lang", "cell", "n"])


def language_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and their log-probabilities (languages x CELLS), from all documents."""
    ship_module("treeline.llm.shingles")
    ship_module(__name__)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = known.mapInArrow(_count_rows, "lang string, cell int, n long").groupBy("lang", "cell") \
        .agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts.column("lang").to_pylist())) or ["und"]
    table = np.full((len(names), CELLS), 0.5)
    table[np.searchsorted(names, counts.column("lang").to_pylist()).astype(int),
          counts.column("cell").to_numpy()] += counts.column("n").to_numpy()
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def _each(values: list[Column]) -> Column:
    """An array scaled to sum to one."""
    return bind(F.array(*values), lambda a: bind(F.aggregate(a, F.lit(0.0), lambda s, x: s + x),
                                                 lambda t: F.transform(a, lambda x: x / t)))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``lang``, ``probability`` and ``text_lang`` (by text alone) of every page row."""
    checkpoint_root(pages.sparkSession)
    ship_module("treeline.llm.html_text")
    names, profiles = language_profiles(docs)
    shared = pages.sparkSession.sparkContext.broadcast(profiles.astype(np.float32))
    languages = range(len(names))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = []
            for html in batch.column("html"):
                data = np.frombuffer(main_text(html.as_py()).encode(), np.uint8)
                fit = shared.value[:, triples(data)].sum(axis=1, dtype=np.float64) * TRUST if len(data) > 2 \
                    else np.zeros(len(shared.value))
                odds = np.exp(np.maximum(fit - fit.max(), -50))
                chances.append(odds / odds.sum())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("page_id", "url", "declared", "host")], pa.array(chances, pa.list_(pa.float64()))],
                names=["page_id", "url", "declared", "host", "text"])

    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    kinds = {f.name: f.dataType.simpleString() for f in pages.select("page_id", "url").schema}
    seen = pages.select("page_id", "url", "html", declared.alias("declared"), host.alias("host")).mapInArrow(
        likelihoods, f"page_id {kinds['page_id']}, url {kinds['url']}, declared string, host string, text array<double>") \
        .withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)).checkpoint()

    sums = [F.sum(F.get("text", F.lit(k))).alias(f"s{k}") for k in languages]
    total = seen.agg(*sums).first()
    overall = [((total[k] or 0.0) + 1.0) / (sum(x or 0.0 for x in total) + len(names)) for k in languages]

    def smoothed(prefix: str, wider: list[Column]) -> list[Column]:
        n = sum(F.col(f"{prefix}{k}") for k in languages)
        return [(F.col(f"{prefix}{k}") + PRIOR_PAGES * wider[k]) / (n + PRIOR_PAGES) for k in languages]

    everywhere = [F.lit(p) for p in overall]
    suffixes = seen.groupBy("suffix").agg(*sums).select("suffix", _each(smoothed("s", everywhere)).alias("by_suffix")).checkpoint()
    hosts = seen.groupBy("host").agg(F.array(*sums).alias("by_host")).checkpoint()
    markup = seen.groupBy("declared").agg(*sums).select("declared", _each(smoothed("s", everywhere)).alias("by_markup")).checkpoint()
    joined = seen.join(small(suffixes), "suffix").join(small(hosts), "host").join(small(markup), "declared")

    others = joined.withColumns({f"o{k}": F.greatest(F.get("by_host", F.lit(k)) - F.get("text", F.lit(k)), F.lit(0.0))
                                 for k in languages})
    place = smoothed("o", [F.get("by_suffix", F.lit(k)) for k in languages])
    fused = _each([F.get("text", F.lit(k)) * place[k] * F.get("by_markup", F.lit(k)) / overall[k] for k in languages])

    def best(chances: Column) -> Column:
        top = F.array_position(chances, F.array_max(chances)).cast("int") - 1
        return F.get(F.array(*[F.lit(n) for n in names]), top)
    return others.select("page_id", "url", "text", fused.alias("fused")).select(
        "page_id", "url", best(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability"),
        best(F.col("text")).alias("text_lang"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every page of a table folder, with profiles from its documents."""
    base = base_dir.rstrip("/")
    return identify(spark.read.parquet(f"{base}/pages.parquet"), spark.read.parquet(f"{base}/documents.parquet"))
