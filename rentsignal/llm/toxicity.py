"""Toxicity scores from boosted trees over a few dense features of a text.

The features are densities of lexicon words, their closeness to second-person words, rates of
capitals, punctuation and disguised spellings, and length. The lexicon joins a short list of common
insults with word beginnings that labelled toxic texts use far more often than others. Tree scores
are turned into probabilities by isotonic regression on rows that the trees have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

SAMPLE_ROWS = 20_000
PART_ROWS = 2_500
LEXICON_SIZE = 4_000
INSULTS = frozenset("""
    idiot stupid moron loser trash scum pathetic worthless disgusting clown dumb imbecile jerk
    fool garbage crap asshole bastard bitch fuck shit retard
    imbécile connard connasse salope débile ordure abruti crétin merde
    dumm blöd arschloch trottel abschaum scheiße wichser hurensohn
    idiota imbécil estúpido gilipollas basura mierda cabrón puta
""".split())
SECOND_PERSON = frozenset("""
    you your yours yourself u ur tu toi te vous votre vos ton ta du dich dir dein deine euch ihr
    usted ustedes vosotros tú ti tus
""".split())
PREFIXES = (3, 5, 7)
PLAIN = str.maketrans("013457@$!|", "oieastasii")
STRONG, WEAK, NEAR = 2.0, 1.0, 5
EDGES = ".,;:!?\"'()[]{}<>|*_-#%&$/\\~`«»“”…¡¿"


def units(word: str) -> list[str]:
    """What the lexicon can hold of a lower-case word: its beginnings (ending in ~) and itself."""
    return [word[:n] + "~" for n in PREFIXES if len(word) >= n] + [word]


class _Codes(dict):
    """Word to a number that holds its lexicon weight in thousandths and four marks; filled as words come."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def weight(self, word: str) -> float:
        known = 4.0 if word in INSULTS or word.endswith("s") and word[:-1] in INSULTS else 0.0
        return max(known, *(self.lexicon.get(u, 0.0) for u in units(word)))

    def __missing__(self, raw: str) -> int:
        if len(self) > 500_000:
            self.clear()
        core = raw.strip(EDGES)
        word = core.lower()
        weight, disguised = self.weight(word), False
        if word and not word.isalpha():
            plain = re.sub(r"[^\w]|_|\d", "", word.translate(PLAIN))
            disguised = any(c.isalpha() for c in word)
            weight = max(weight, self.weight(plain))
        marks = (word in SECOND_PERSON) | (len(core) > 1 and core.isupper()) << 1 | disguised << 2 | core[:1].isupper() << 3
        self[raw] = code = int(weight * 1000) << 4 | marks
        return code


def features(text: str | None, codes: _Codes) -> list[float]:
    """The feature vector of a text; a null, empty or blank text has zeros only."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * 15
    n = len(words)
    code = np.fromiter(map(codes.__getitem__, words), np.int64, n)
    weight, size = (code >> 4) / 1000, len(text)
    strong, you = np.flatnonzero(weight >= STRONG), np.flatnonzero(code & 1)
    close = 0.0
    if len(strong) and len(you):
        at = np.searchsorted(you, strong)
        gap = np.minimum(np.abs(strong - you[np.minimum(at, len(you) - 1)]), np.abs(strong - you[np.maximum(at - 1, 0)]))
        close = float((gap <= NEAR).mean())
    top = np.sort(weight)[-3:]
    return [float(np.log1p(n)), len(strong) / n, float(np.log1p(len(strong))), float(weight.mean()), float(top[-1]),
            float(top.sum()), float((weight >= WEAK).mean()), float(np.log1p(len(np.unique(code[strong])))), len(you) / n, close,
            float((code & 2 > 0).mean()), float((code & 8 > 0).mean()), text.count("!") / size,
            (text.count("?") + text.count(".") + text.count(",")) / size, float((code & 4 > 0).mean())]


def _feature_column(lexicons: list[dict[str, float]]):
    """A function of (text, number of the lexicon) that gives the features as an array."""
    shared: dict[int, _Codes] = {}

    @F.pandas_udf("array<double>")
    def vectors(text: pd.Series, which: pd.Series) -> pd.Series:
        return pd.Series([features(t, shared.setdefault(i, _Codes(lexicons[i]))) for t, i in zip(text, which)], dtype=object)
    return vectors


def _unit_counts(batches):
    """Per batch and (fold, label): in how many texts each unit occurs, and how often."""
    for batch in batches:
        texts, total = Counter(), Counter()
        for text, fold, label in zip(*(c.to_pylist() for c in batch.columns)):
            found = Counter()
            for word, n in Counter((text or "").lower().split()).items():
                for unit in units(word.strip(EDGES)):
                    found[unit] += n
            for unit, n in found.items():
                texts[unit, fold, label] += 1
                total[unit, fold, label] += n
        keys = list(zip(*texts)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.int32()),
             pa.array(list(texts.values()), pa.int64()), pa.array([total[k] for k in texts], pa.int64())],
            names=["unit", "fold", "label", "texts", "total"])


def learn_lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """Weights of word beginnings from ``sample`` (text, fold, label): without fold 0, without fold 1, from all.

    A weight is the log ratio of a unit's rates in toxic and other texts. Units count if the ratio is
    certain enough; the ``LEXICON_SIZE`` most certain ones are kept.
    """
    counts = cut_lineage(sample.select("text", "fold", "label")
                         .mapInArrow(_unit_counts, "unit string, fold int, label int, texts long, total long")
                         .where("unit not in ('', '~')").groupBy("unit")
                         .agg(*[F.sum(F.when((F.col("fold") == f) & (F.col("label") == y), F.col(c)).otherwise(0)).alias(f"{c}{f}{y}")
                                for c in ("texts", "total") for f in (0, 1) for y in (0, 1)])
                         .where("texts01 + texts11 >= 2"))
    rows = {(r["fold"], r["label"]): r["n"] for r in sample.groupBy("fold", "label").agg(F.count("*").alias("n")).collect()}
    out = []
    for folds in ((1,), (0,), (0, 1)):
        n = [sum(rows.get((f, y), 0) for f in folds) + 1 for y in (0, 1)]
        of = {(c, y): sum((F.col(f"{c}{f}{y}") for f in folds), F.lit(0.5)) for c in ("texts", "total") for y in (0, 1)}
        weight = F.log(of["total", 1] / n[1]) - F.log(of["total", 0] / n[0])
        sure = weight / F.sqrt(1 / of["texts", 1] + 1 / of["texts", 0])
        best = (counts.select("unit", weight.alias("weight"), sure.alias("sure"), of["texts", 1].alias("seen"))
                .where("seen > 3 and weight > 0.7 and sure > 2.5").orderBy(F.desc("sure"), "unit").limit(LEXICON_SIZE))
        out.append(without_stubs({r["unit"]: (float(r["weight"]), r["seen"]) for r in best.collect()}))
    return out


def without_stubs(found: dict[str, tuple[float, float]]) -> dict[str, float]:
    """The weights of ``found`` (unit: weight, texts) less beginnings that owe most of their texts to one longer unit.

    A beginning counts for itself only if several words share it; "wor~" would otherwise blame "word" for "worthless".
    """
    stubs = {short for unit, (_, texts) in found.items() for short in units(unit.rstrip("~"))
             if len(short.rstrip("~")) + short.endswith("~") / 2 < len(unit.rstrip("~")) + (not unit.endswith("~"))
             and short in found and texts >= 0.6 * found[short][1]}
    return {unit: weight for unit, (weight, _) in found.items() if unit not in stubs}


@dataclass
class ToxicityModel:
    """A fitted scorer. ``score`` gives a column of probabilities for any text column."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def add_score(self, df: DataFrame, text: str, score_col: str) -> DataFrame:
        """``df`` with the probability that ``text`` is toxic; null and empty texts are scored as well."""
        vectors = _feature_column([self.lexicon])
        if self.trees is None:
            return df.withColumn(score_col, F.lit(self.base_rate))
        rows = df.withColumn("_features", array_to_vector(vectors(F.col(text).cast("string"), F.lit(0))))
        scored = self.trees.transform(rows).withColumn("_raw", _likely(F.col("_probability")))
        return (self.calibration.transform(scored)
                .withColumn(score_col, F.least(F.greatest(F.col("_calibrated"), F.lit(0.0)), F.lit(1.0)))
                .drop("_features", "_margin", "_probability", "_class", "_raw", "_calibrated"))


def _likely(probability: Column) -> Column:
    return vector_to_array(probability)[1]


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fits a scorer on ``labelled`` rows; beyond ``sample_rows`` of them, on those with the lowest hashes of ``key``.

    Rows without a label are left out. With labels of one kind only, or none, every text gets their rate as score.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.xxhash64(key).alias("hash"), F.col(text).cast("string").alias("text"),
                                                           F.col(label).cast("int").alias("label"))
    few = rows.sparkSession.sparkContext.defaultParallelism
    # Only hashes are sorted, so no task gathers the texts.
    last = rows.select("hash").orderBy("hash").limit(sample_rows).agg(F.max("hash")).first()[0]
    sample = cut_lineage(rows.where(F.col("hash") <= F.lit(last)).repartition(few, "hash")
                         .withColumn("fold", F.pmod("hash", F.lit(2)).cast("int")))
    n, toxic = sample.agg(F.count("label"), F.sum("label")).first()
    if not n or toxic in (0, n):
        return ToxicityModel({}, None, None, (toxic or 0) / max(n, 1))
    lexicons = learn_lexicons(sample)
    vectors = _feature_column(lexicons)
    part = F.pmod(F.shiftright("hash", 8), F.lit(10))
    rows = cut_lineage(sample.select(array_to_vector(vectors("text", "fold")).alias("_features"), F.col("label").cast("double").alias("label"),
                                     (part < 3).alias("held")))
    # Texts are read by all cores; the few numbers left of them would make a hundred passes of near-empty tasks there.
    rows = rows.coalesce(-(-n // PART_ROWS))
    booster = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_class", maxIter=25, maxDepth=4,
                            stepSize=0.2, subsamplingRate=0.8, minInstancesPerNode=3, seed=7)
    trees = booster.setRawPredictionCol("_margin").setProbabilityCol("_probability").fit(rows.where("not held"))
    raw = trees.transform(rows.where("held")).withColumn("_raw", _likely(F.col("_probability")))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_calibrated").fit(raw)
    return ToxicityModel(lexicons[2], trees, calibration, toxic / n)
