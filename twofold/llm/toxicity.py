"""Score texts for toxicity with boosted trees over features of their wording."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.storage import keep

WORD = re.compile(r"[^\W\d_]+")
# Letters with a digit or sign between them, as in "id1ot" or "st*pid".
MASKED = re.compile(r"[^\W\d_][0-9@$*!#+]{1,3}[^\W\d_]")
LOUD = re.compile(r"[!?]{2,}")
# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    clown disgusting dumb filth fool idiot imbecile loser moron pathetic scum stupid trash ugly vermin worthless
    abschaum arschloch dumm dummkopf idiotin trottel versager widerlich
    abruti connard crétin débile imbécile minable raclure
    asqueroso basura escoria estúpido imbécil inútil patético tonto
""".split())
# "You" and "your" in the same languages.
YOU = frozenset("""
    you your yours yourself du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros vuestro
""".split())
NEAR = 5  # words


def units(word: str) -> set[str]:
    """A lower-cased word and, marked by a dash, its beginnings of 4 to 8 letters."""
    return {word, *(word[:n] + "-" for n in range(4, min(8, len(word)) + 1))}


def learn_terms(labelled: DataFrame, most: int = 2_000, support: int = 4) -> dict[str, float]:
    """Words and word beginnings that are typical of toxic texts, with their log odds ratios.

    ``labelled`` has ``text`` and ``toxic``.  A term is in ``support`` toxic
    texts at least; the ``most`` typical ones are returned.
    """

    def listed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for text, toxic in zip(part.column(0), part.column(1).to_pylist()):
                found = set().union(*map(units, set(WORD.findall((text.as_py() or "").lower()))))
                yield pa.record_batch([pa.array(sorted(found), pa.string()), pa.array([int(toxic)] * len(found), pa.int32())], ["term", "toxic"])

    toxic, texts = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counts = labelled.select("text", "toxic").mapInArrow(listed, "term string, toxic int").groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    odds = F.ln((F.col("bad") + 0.5) / (toxic - F.col("bad") + 0.5)) - F.ln((F.col("all") - F.col("bad") + 0.5) / (texts - toxic - F.col("all") + F.col("bad") + 0.5))
    typical = counts.where(F.col("bad") >= support).withColumn("odds", odds).where("odds > 2.5").orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "term").limit(most)
    return {r.term: r.odds for r in typical.collect()}


def text_features(text: str, weight) -> list[float]:
    """Rates per word or character; an empty text gives zeros."""
    words = WORD.findall(text)
    if not words:
        return [0.0] * 12
    lower = [w.lower() for w in words]
    insults = [i for i, w in enumerate(lower) if w in INSULTS]
    weights = np.fromiter(map(weight, lower), float, len(lower))
    typical = np.flatnonzero(weights)
    marked = {*insults, *typical.tolist()}
    aimed = sum(1 for i in marked if not YOU.isdisjoint(lower[max(0, i - NEAR) : i + NEAR + 1]))
    n, chars = len(words), len(text)
    return [
        log1p(n), len(insults) / n, log1p(len(insults)), len(typical) / n, log1p(len(typical)), float(weights.sum()) / n, float(weights.max()),
        aimed / n, sum(map(str.isupper, words)) / n, (text.count("!") + text.count("?")) / chars, len(LOUD.findall(text)) / n, len(MASKED.findall(text)) / n,
    ]


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is ignored).  At most
    ``max_labelled`` of them, picked by a hash of the id, are learned from: two
    fifths give the typical terms, two fifths the trees, and one fifth maps the
    trees' output to probabilities.  Only the text is scored; null and empty
    texts are scored like any other, as texts without words.  If the labels
    hold one class only, its value is every text's score; without labels it is 0.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5))
    sample = keep(
        labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long").alias("_doc"), F.col("toxic").cast("int").alias("toxic"), part.alias("part"))
        .orderBy(F.xxhash64("_doc"), "_doc").limit(max_labelled), "toxicity-labels",
    )
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    seen = {(r.fit, r.toxic) for r in sample.select((F.col("part") < 4).alias("fit"), "toxic").distinct().collect()}
    if len({toxic for _, toxic in seen}) < 2 or len(seen) < 4:
        mean = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.select("doc_id", F.lit(float(mean)).alias("score"), F.lit(int(mean >= 0.5)).alias("predicted"))

    labelled = F.broadcast(sample)
    terms = learn_terms(docs.join(labelled.where("part < 2"), F.col("doc_id") == F.col("_doc")))

    def described(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = lru_cache(1 << 17)(lambda word: max((terms.get(u, 0.0) for u in units(word)), default=0.0))
        for part in parts:
            rows = pa.array([text_features(t.as_py() or "", weight) for t in part.column(1)], pa.list_(pa.float64()))
            yield pa.record_batch([part.column(0), rows], ["doc_id", "features"])

    rows = keep(docs.mapInArrow(described, "doc_id long, features array<double>"), "text-features").withColumn("features", array_to_vector("features"))
    known = rows.join(labelled.where("part >= 2"), F.col("doc_id") == F.col("_doc")).withColumn("label", F.col("toxic").cast("double")).repartition(1).cache()
    # At most ``max_labelled`` short rows: one task each, since rounds are many and brief.
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.5, seed=7).fit(known.where("part < 4"))
    raw = vector_to_array("probability")[1]
    calibrated = IsotonicRegression(featuresCol="raw", labelCol="label").fit(trees.transform(known.where("part = 4")).select(raw.alias("raw"), "label"))
    known.unpersist()
    scored = calibrated.transform(trees.transform(rows).select("doc_id", raw.alias("raw")))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction"))
    return scored.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
