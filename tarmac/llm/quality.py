"""Quality rules: fixed checks on a text, then a robust outlier test on its statistics.

For each language and source, a minimum covariance determinant estimate gives
the centre and spread of the statistics of ordinary texts. Texts far from it in
Mahalanobis distance are rejected. The estimate is refined by concentration
steps, each one aggregation over all texts, so a source of any size is spread
over many tasks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import pinned

SPACES = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Least standard deviation of each transformed statistic: what still counts as ordinary variation.
LEAST_SPREAD = np.array([0.12, 0.05, 0.10, 0.12])
KEPT_SHARE = 0.75
#: With up to this many groups, their estimates (20 numbers each) are sent to every task, so that texts stay where they are.
FEW_GROUPS = 50_000
#: Squared distance beyond which a text is an outlier: 1 in 10,000 for four normal statistics.
OUTLIER = 23.5


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The counts named in COUNTS; words are separated by ASCII white space only."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    seen: set[bytes] = set()
    repeats = 0
    for line in data.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.strip():
            seen.add(line)
    repeated = 0
    if len(words) > 3:
        ids: dict[bytes, int] = {}
        order = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
        _, pairs = np.unique(order[:-1] * len(ids) + order[1:], return_inverse=True)
        _, windows, sizes = np.unique(pairs[:-1] * len(ids) + order[2:], return_inverse=True, return_counts=True)
        twice = sizes[windows] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:shift + len(twice)] |= twice
        repeated = int(covered.sum())
    return (len(words), len(text) - sum(text.count(x) for x in SPACES), sum(text.count(x) for x in SYMBOLS),
            repeats, repeated)


def count_text(text: str) -> Column:
    """Struct of COUNTS for each whole text; null counts as empty."""

    @F.pandas_udf(", ".join(f"{x} long" for x in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(x or "") for x in texts], columns=list(COUNTS))

    return counted(text)


def statistics() -> list[Column]:
    """Transformed statistics that ordinary texts of any length share."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(F.col("word_chars") / words),
            F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
            F.sqrt(F.col("n_dup_lines") / (words / 10 + 10)),
            F.sqrt(F.col("n_repeat_words") / (words + 50))]


def _with_groups(texts: DataFrame, groups: DataFrame, keys: list[str], count: int, how: str = "inner") -> DataFrame:
    """Texts with the row of their group; only with very many groups are the texts shuffled for it."""
    return texts.join(F.broadcast(groups) if count <= FEW_GROUPS else groups, keys, how)


def _distance(size: int) -> Column:
    """Squared distance of column ``x`` from ``centre`` under ``inverse`` (row by row)."""
    d = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum((d[i] * d[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))


def robust_estimates(stats: DataFrame, keys: list[str], steps: int = 4) -> DataFrame:
    """Centre and inverse covariance of array column ``x`` for each value of ``keys``.

    Starts from the medians, then repeats: keep the nearest three quarters of
    each group, estimate again. Small groups and constant statistics get the
    least spread instead of a singular matrix.
    """
    size = len(LEAST_SPREAD)
    start = np.diag(1 / (3 * LEAST_SPREAD) ** 2).ravel()
    now = pinned(stats.groupBy(*keys).agg(F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(size)]).alias("centre"))
                 .withColumn("inverse", F.array(*[F.lit(float(v)) for v in start])))
    groups = now.count()

    def inverted(frames):
        for frame in frames:
            centres, inverses = [], []
            for sums, products, n in zip(frame["sums"], frame["products"], frame["n"]):
                mean = np.array(sums) / n
                cov = np.array(products).reshape(size, size) / n - np.outer(mean, mean)
                # The nearest three quarters of normal data spread less than all of them.
                values, vectors = np.linalg.eigh(1.6 * cov / np.outer(LEAST_SPREAD, LEAST_SPREAD))
                inverse = (vectors / np.maximum(values, 1.0)) @ vectors.T / np.outer(LEAST_SPREAD, LEAST_SPREAD)
                centres.append(mean)
                inverses.append(inverse.ravel())
            yield frame[keys].assign(centre=centres, inverse=inverses)

    kinds = {f.name: f.dataType.simpleString() for f in stats.schema}
    schema = ", ".join([*(f"`{k}` {kinds[k]}" for k in keys), "centre array<double>", "inverse array<double>"])
    for _ in range(steps):
        far = _with_groups(stats, now, keys, groups).withColumn("d", _distance(size))
        limits = far.groupBy(*keys).agg(F.percentile_approx("d", KEPT_SHARE, 1000).alias("limit"))
        near = _with_groups(far, limits, keys, groups).where("d <= limit")
        now = pinned(near.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(size)]).alias("sums"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(size)]).alias("products"))
            .mapInPandas(inverted, schema))
    return now


def quality_verdicts(docs: DataFrame, steps: int = 4) -> DataFrame:
    """doc_id, the counts, base_failed, kept and distance for each row of ``docs`` (doc_id, text, lang, source).

    A text fails the fixed checks with under 50 words or with over half of its
    words in repeated three-word windows; only the others shape the estimates
    and are held against them. A null text is empty; a null language or source
    is a group of its own. Every row gets a verdict, repeated ones too.
    """
    counted = pinned(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("_lang"), F.coalesce("source", F.lit("")).alias("_source"),
                                 count_text("text").alias("c")).select("doc_id", "_lang", "_source", "c.*"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = counted.withColumn("base_failed", failed).withColumn("x", F.array(*statistics()))
    keys = ["_lang", "_source"]
    estimates = robust_estimates(stats.where("not base_failed").select(*keys, "x"), keys, steps)
    judged = _with_groups(stats, estimates, keys, estimates.count(), "left").withColumn("distance", F.when(~F.col("base_failed"), _distance(len(LEAST_SPREAD))))
    return judged.select("doc_id", *COUNTS, "base_failed",
                         (~F.col("base_failed") & F.coalesce(F.col("distance") <= OUTLIER, F.lit(True))).alias("kept"), "distance")
