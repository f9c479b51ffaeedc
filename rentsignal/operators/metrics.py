"""Evaluation: confusion reports, log loss, ROC curves and AUC.

Row-level work (matching, clipping, counting) is one Spark aggregation; the
statistics of a K x K confusion matrix are then computed from its K^2 counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import running_sums

EPS = 1e-15


# ------------------------------------------------------------------ distributions

def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > 1e-300 else 1e-300
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > 1e-300 else 1e-300
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def beta_cdf(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def beta_ppf(q: float, a: float, b: float) -> float:
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if beta_cdf(mid, a, b) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def binom_upper_tail(x: int, n: int, p: float) -> float:
    """P(Binomial(n, p) >= x)."""
    if x <= 0:
        return 1.0
    if x > n:
        return 0.0
    return beta_cdf(p, x, n - x + 1)


def clopper_pearson(x: int, n: int, level: float = 0.95) -> tuple[float, float]:
    alpha = 1 - level
    lo = 0.0 if x == 0 else beta_ppf(alpha / 2, x, n - x + 1)
    hi = 1.0 if x == n else beta_ppf(1 - alpha / 2, x + 1, n - x)
    return lo, hi


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        ap, s, d = a, 1.0 / a, 1.0 / a
        for _ in range(100000):
            ap += 1
            d *= x / ap
            s += d
            if abs(d) < abs(s) * 1e-16:
                break
        return 1.0 - s * math.exp(-x + a * math.log(x) - gln)
    b, c, d = x + 1 - a, 1e300, 1.0 / (x + 1 - a)
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = b + an / c
        c = c if abs(c) > 1e-300 else 1e-300
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_sf(stat: float, dof: int) -> float:
    return _gamma_q(dof / 2.0, stat / 2.0)


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


# ------------------------------------------------------------------ confusion matrix

def confusion_counts(df: DataFrame, predicted: str, actual: str, classes) -> list[list[int]]:
    """m[i][j] = rows predicted classes[i] whose actual class is classes[j]."""
    rows = df.groupBy(predicted, actual).agg(F.count(F.lit(1)).alias("n")).collect()
    idx = {c: i for i, c in enumerate(classes)}
    m = [[0] * len(classes) for _ in classes]
    for r in rows:
        if r[predicted] in idx and r[actual] in idx:
            m[idx[r[predicted]]][idx[r[actual]]] += int(r["n"])
    return m


def _ratio(a: float, b: float):
    return None if b == 0 else a / b


def confusion_statistics(m: list[list[int]], classes) -> list[tuple]:
    """(metric, class, value) rows: cells, overall statistics and per-class rates."""
    k = len(classes)
    n = sum(sum(r) for r in m)
    x = sum(m[i][i] for i in range(k))
    rows = [("count", f"{classes[i]}|{classes[j]}", float(m[i][j])) for i in range(k) for j in range(k)]
    row_tot = [sum(m[i]) for i in range(k)]
    col_tot = [sum(m[i][j] for i in range(k)) for j in range(k)]
    acc = _ratio(x, n)
    lo, hi = clopper_pearson(x, n) if n else (None, None)
    nir = _ratio(max(col_tot), n) if n else None
    nir_p = binom_upper_tail(x, n, nir) if n else None
    pe = _ratio(sum(row_tot[i] * col_tot[i] for i in range(k)), n * n) if n else None
    kappa = _ratio(acc - pe, 1 - pe) if acc is not None and pe is not None else None
    stat, used = 0.0, False
    for i in range(k):
        for j in range(i + 1, k):
            s = m[i][j] + m[j][i]
            if s > 0:
                stat += (m[i][j] - m[j][i]) ** 2 / s
                used = True
    mcnemar = chi2_sf(stat, k * (k - 1) // 2) if used else None
    for name, v in [("accuracy", acc), ("ci_low", lo), ("ci_high", hi), ("nir", nir),
                    ("nir_p", nir_p), ("kappa", kappa), ("mcnemar_p", mcnemar)]:
        rows.append((name, None, None if v is None else float(v)))
    for i, c in enumerate(classes):
        tp = m[i][i]
        fp = row_tot[i] - tp
        fn = col_tot[i] - tp
        tn = n - tp - fp - fn
        sens, spec = _ratio(tp, tp + fn), _ratio(tn, tn + fp)
        stats = {
            "sensitivity": sens, "specificity": spec,
            "ppv": _ratio(tp, tp + fp), "npv": _ratio(tn, tn + fn),
            "prevalence": _ratio(tp + fn, n), "detection_rate": _ratio(tp, n),
            "detection_prevalence": _ratio(tp + fp, n),
            "balanced_accuracy": None if sens is None or spec is None else (sens + spec) / 2,
        }
        rows += [(name, c, None if v is None else float(v)) for name, v in stats.items()]
    return rows


REPORT_SCHEMA = "metric string, class string, value double"


def confusion_report(df: DataFrame, predicted: str, actual: str, classes,
                     extra: list[tuple] | None = None) -> DataFrame:
    m = confusion_counts(df, predicted, actual, classes)
    rows = confusion_statistics(m, classes) + list(extra or [])
    return df.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


# ------------------------------------------------------------------ probabilities

def true_class_probability(actual: str, classes) -> F.Column:
    chain = None
    for c in classes:
        chain = (F.when(F.col(actual) == c, F.col(c)) if chain is None
                 else chain.when(F.col(actual) == c, F.col(c)))
    return chain


def log_loss_column(actual: str, classes, eps: float = EPS) -> F.Column:
    p = true_class_probability(actual, classes)
    return -F.log(F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps)))


def log_loss(scored: DataFrame, actual: str, classes, eps: float = EPS) -> float:
    return float(scored.agg(F.avg(log_loss_column(actual, classes, eps))).first()[0])


def most_probable(classes, ties: str = "first") -> F.Column:
    """Class with the largest probability column; ties go to the first (or last) listed."""
    order = list(classes) if ties == "first" else list(reversed(classes))
    best = F.greatest(*[F.col(c) for c in classes])
    chain = None
    for c in order:
        chain = (F.when(F.col(c) == best, F.lit(c)) if chain is None
                 else chain.when(F.col(c) == best, F.lit(c)))
    return chain


# ------------------------------------------------------------------ ROC

def roc_curve(scored: DataFrame, score: str, positive: F.Column) -> DataFrame:
    """(threshold, tpr, fpr, auc) for predicting positive when score >= threshold."""
    counts = scored.groupBy(score).agg(
        F.count_if(positive).cast("double").alias("pos"),
        F.count_if(~positive).cast("double").alias("neg")).withColumn("_g", F.lit(1))
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = float(tot.P or 0), float(tot.N or 0)
    cum = running_sums(counts, ["_g"], score, ["pos", "neg"], descending=True)
    tpr = F.col("cum_pos") / F.lit(P) if P else F.lit(None).cast("double")
    fpr = F.col("cum_neg") / F.lit(N) if N else F.lit(None).cast("double")
    prev_tpr = (F.col("cum_pos") - F.col("pos")) / F.lit(P) if P else F.lit(None).cast("double")
    prev_fpr = (F.col("cum_neg") - F.col("neg")) / F.lit(N) if N else F.lit(None).cast("double")
    curve = cum.select(F.col(score).alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"),
                       ((fpr - prev_fpr) * (tpr + prev_tpr) / 2).alias("_area"))
    auc = curve.agg(F.sum("_area")).first()[0]
    return curve.drop("_area").withColumn("auc", F.lit(auc).cast("double"))
