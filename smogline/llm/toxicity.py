"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of word stems is learned from labelled texts: stems that are far more
common in toxic ones. Features are the density of its words in the text and in
its worst stretch, their nearness to a second-person word, capitals,
exclamation marks, and words obfuscated by digits or symbols. Gradient-boosted
trees turn these into a score, and an isotonic fit on rows that the trees
haven't seen turns that into a probability.

At most about ``TRAIN_ROWS`` labelled rows that aren't held out are used. Null
and empty texts get the score of a text without any feature. Without labelled
rows of both kinds, all scores are 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.batches import held_out, per_document
from smogline.llm.exchange import among
from smogline.llm.hashing import LOWER, Slices, pieces, text_buffer, words

TRAIN_ROWS = 8_000
STEM = 5  # bytes
MIN_TEXTS = 4
MIN_RATIO = 8.0
STRETCH = 50  # words
SECOND_PERSON = "you your yours yourself u ur tu te ti tus du dich dir dein deine ihr euch toi vous votre vos usted ustedes vosotros"
#: Common insults, known from the start; stems learned from the labels come on top.
INSULTS = (
    "idiot moron stupid dumb loser trash scum worthless pathetic disgusting clown imbecile jerk bastard bitch asshole "
    "crap fool filth vermin idiota estúpido imbécil basura asqueroso payaso tonto connard imbécile ordure débile salaud "
    "crétin trottel dummkopf arschloch abschaum widerlich blödmann schwachkopf"
)
FOLDS = 4
FEATURES = ("hits", "share", "worst", "strong", "near_you", "capitals", "marks", "obfuscated", "length")


@dataclass
class Lexicon:
    stems: np.ndarray  # ascending names
    weights: np.ndarray  # log of how much more common each is in toxic texts


def _names(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, stem and whole name of each lower-cased word without marks at its ends, and each text's first word."""
    begin, end, first = words(data, starts)
    mark = ((data < 48) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 128))).astype(np.int8)
    a, b = begin.copy(), end.copy()
    for _ in range(4):
        a += (a < b - 1) & (mark[a] > 0)
        b -= (a < b - 1) & (mark[b - 1] > 0)
    names = Slices(LOWER[data])
    return begin, end, names.names(a, np.minimum(a + STEM, b)), names.names(a, b), first


YOU = np.sort(_names(*text_buffer(pa.array([SECOND_PERSON])))[3])
KNOWN = np.unique(_names(*text_buffer(pa.array([INSULTS])))[2])


def text_features(lexicon: Lexicon, texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    data, starts = text_buffer(pa.array(texts, pa.string()))
    out = np.zeros((len(texts), len(FEATURES)))
    for i, j in pieces(starts):
        run, s = data[starts[i] : starts[j]], starts[i : j + 1] - starts[i]
        if not len(run):
            continue
        begin, end, stems, whole, first = _names(run, s)
        n = np.diff(first)

        def total(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(values)))[edges])

        hit = among(stems, lexicon.stems)
        weight = np.zeros(len(stems))
        weight[hit] = lexicon.weights[np.searchsorted(lexicon.stems, stems[hit])]
        doc = np.repeat(np.arange(j - i), n)
        sums = np.concatenate(([0], np.cumsum(hit)))
        stretch = sums[np.minimum(np.arange(len(hit)) + STRETCH, first[doc + 1])] - sums[:-1]
        worst, near = np.zeros(j - i), np.zeros(j - i)
        np.maximum.at(worst, doc, stretch)
        you = np.flatnonzero(among(whole, YOU))
        hits = np.flatnonzero(hit)
        if len(you) and len(hits):
            at = np.searchsorted(you, hits)
            for side in (np.maximum(at - 1, 0), np.minimum(at, len(you) - 1)):
                close = doc[you[side]] == doc[hits]
                np.maximum.at(near, doc[hits[close]], 1 / (1 + np.abs(you[side] - hits)[close]))
        digit = (run >= 48) & (run <= 57) | np.isin(run, np.frombuffer(b"@$*", np.uint8))
        letter = (run >= 97) & (run <= 122) | (run >= 65) & (run <= 90)
        digits, letters = (np.concatenate(([0], np.cumsum(x))) for x in (digit, letter))
        mixed = (digits[end - 1] > digits[begin + 1 - (end - begin == 1)]) & (letters[end] > letters[begin])
        size, count = np.maximum(np.diff(s), 1), np.maximum(n, 1)
        hits = total(hit, first)
        columns = (hits, hits / count, worst, total(weight * hit, first), near, total((run >= 65) & (run <= 90), s) / size, total(run == 33, s) / size, total(mixed, first) / count, np.log1p(n))
        out[i:j] = np.stack(columns, axis=1)
    return out


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """Stems that at least MIN_TEXTS toxic texts hold and that are MIN_RATIO times more common there."""
    data, starts = text_buffer(pa.array(texts, pa.string()))
    found: tuple[list, list] = ([], [])
    for i, j in pieces(starts):
        _, _, stems, _, first = _names(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
        for k in range(j - i):
            found[int(toxic[i + k])].append(np.unique(stems[first[k] : first[k + 1]]))
    clean, bad = (np.unique(np.concatenate([np.zeros(0, np.uint64), *f]), return_counts=True) for f in found)
    other = np.zeros(len(bad[0]))
    known = among(bad[0], clean[0])
    other[known] = clean[1][np.searchsorted(clean[0], bad[0][known])]
    ratio = (bad[1] / max(1, len(found[1]))) / ((other + 0.5) / max(1, len(found[0])))
    keep = (bad[1] >= MIN_TEXTS) & (ratio >= MIN_RATIO)
    stems = np.union1d(bad[0][keep], KNOWN)
    weights = np.full(len(stems), np.log(2 * MIN_RATIO))
    weights[np.searchsorted(stems, bad[0][keep])] = np.log(ratio[keep])
    return Lexicon(stems, weights)


@dataclass
class Model:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the lexicon, trees on three quarters of the labelled rows, and their calibration on the rest."""
    spark = documents.sparkSession
    usable = labels.filter(~held_out() & F.col("toxic").isNotNull()).select(F.col("doc_id"), F.col("toxic").cast("double").alias("toxic"))
    share = min(1.0, TRAIN_ROWS / max(1, usable.count()))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    drawn = usable.filter(order <= share * (1 << 20)).dropDuplicates(["doc_id"]).limit(2 * TRAIN_ROWS)
    found = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").collect()
    found.sort(key=lambda r: r.doc_id)
    texts, toxic = [r.text or "" for r in found], np.array([r.toxic for r in found])
    if len(set(toxic)) < 2:
        return Model(Lexicon(np.zeros(0, np.uint64), np.zeros(0)), None, None)
    part = np.random.default_rng(6).integers(0, FOLDS, len(texts))
    features = np.zeros((len(texts), len(FEATURES)))
    for k in range(FOLDS):  # a row's own label has no part in its features
        others = learn_lexicon([t for t, p in zip(texts, part, strict=True) if p != k], toxic[part != k])
        features[part == k] = text_features(others, [t for t, p in zip(texts, part, strict=True) if p == k])
    lexicon = learn_lexicon(texts, toxic)
    rows = [(f, t, int(p)) for f, t, p in zip(features.tolist(), toxic.tolist(), part, strict=True)]
    table = spark.createDataFrame(rows, "features array<double>, label double, part int").withColumn("features", array_to_vector("features")).coalesce(2).cache()
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=6).fit(table.filter("part > 0"))
    scored = trees.transform(table.filter("part = 0")).withColumn("raw", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored.select("raw", "label"))
    table.unpersist()
    return Model(lexicon, trees, curve)


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score and predicted of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model.lexicon)
    rows = per_document(documents, "dense array<double>", lambda texts: {"dense": text_features(shared.value, texts).tolist()})
    if model.trees is None:
        score = F.lit(0.0)
    else:
        rows = model.trees.transform(rows.withColumn("features", array_to_vector("dense"))).withColumn("raw", vector_to_array("probability")[1])
        rows = model.curve.setFeaturesCol("raw").setPredictionCol("calibrated").transform(rows)
        # the trees' own order is kept where the calibration is flat
        score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.99 * F.col("calibrated") + 0.01 * F.col("raw")))
    return rows.select("doc_id", "held_out", score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))
