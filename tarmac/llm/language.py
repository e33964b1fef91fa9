"""Language identification in two steps: the family first, then the language within it.

A multinomial model tells families apart; within a family, one linear support
vector machine for each pair of languages votes. Both read hashed letter
n-grams of the whole text.
"""


from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import pinned, sample_rows, strings

FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "bg", "sr"],
}
UNKNOWN = "und"
SIZE = 2048
BLOCK = 1 << 20


def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x10000)])


def profile(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Unit vector of the text's hashed letter 1-, 2- and 3-grams, or None if it has no letter."""
    counts = np.zeros(SIZE)
    found = False
    for start in range(0, len(text), BLOCK):
        part = text[max(0, start - 2):start + BLOCK].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        known = letters[np.minimum(codes, 0xFFFF)]
        for i in np.flatnonzero(codes > 0xFFFF):
            known[i] = chr(codes[i]).isalpha()
        if not known.any():
            continue
        found = True
        codes = np.where(known, codes, 32).astype(np.uint32)
        codes = np.concatenate([[32], codes[(codes != 32) | np.append(True, codes[:-1] != 32)], [32]]).astype(np.uint32)
        grams = codes
        for n in range(3):
            if n:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[n:]
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=SIZE)
    if not found:
        return None
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


def _profiles(text: str) -> Column:
    @F.pandas_udf("array<double>")
    def profiled(texts: pd.Series) -> pd.Series:
        letters = _letters()
        return texts.map(lambda x: profile(x or "", letters))

    return profiled(text)


@dataclass
class LanguageModel:
    """Weights of the family model and of the pairwise machines; each ends with its intercept."""

    families: list[list[str]] = field(default_factory=list)
    family_weights: np.ndarray | None = None
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, vector: np.ndarray | None) -> tuple[str, float]:
        if vector is None or not self.families:
            return UNKNOWN, 0.0
        row = np.append(vector, 1.0)
        chosen, share = 0, 1.0
        if self.family_weights is not None:
            logits = self.family_weights @ row
            odds = np.exp(logits - logits.max())
            chosen = int(odds.argmax())
            share = float(odds[chosen] / odds.sum())
        members = self.families[chosen]
        if len(members) == 1:
            return members[0], share
        votes = dict.fromkeys(members, 0.0)
        support = dict.fromkeys(members, 0.0)
        for (a, b), weights in self.pairs.items():
            if a in votes:
                for_a = 1 / (1 + np.exp(-np.clip(4 * float(weights @ row), -50, 50)))
                votes[a if for_a >= 0.5 else b] += 1
                support[a] += for_a
                support[b] += 1 - for_a
        best = max(members, key=lambda x: (votes[x], support[x], x))
        return best, share * support[best] / (len(members) - 1)


def train_language_model(labelled: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """Fit on ``labelled`` (text, lang), on about ``rows_per_language`` rows of each language.

    Rows with a null language or without a letter are left out. No labelled
    rows give a model that answers ``und``; a single language or family needs
    no model of its own.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel()
    parts = [sample_rows(labelled.where(F.col("lang") == x), n, rows_per_language, 11) for x, n in sorted(sizes.items())]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = pinned(rows.select("lang", _profiles("text").alias("profile")).where(F.col("profile").isNotNull()))
    present = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    home = {x: name for name, members in FAMILIES.items() for x in members}
    grouped: dict[str, list[str]] = {}
    for lang in present:
        grouped.setdefault(home.get(lang, lang), []).append(lang)
    model = LanguageModel(list(grouped.values()))
    rows = rows.withColumn("features", array_to_vector("profile")).drop("profile")

    def labelled_by(classes: list[list[str]]) -> DataFrame:
        label = F.coalesce(*[F.when(F.col("lang").isin(x), F.lit(float(i))) for i, x in enumerate(classes)])
        return rows.select(label.alias("label"), "features").where("label is not null")

    if len(model.families) > 1:
        fitted = LogisticRegression(family="multinomial", maxIter=15, regParam=1e-4, standardization=False).fit(
            labelled_by(model.families))
        model.family_weights = np.column_stack([fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()])
    for members in model.families:
        for a, b in combinations(members, 2):
            fitted = LinearSVC(maxIter=15, regParam=1e-4, standardization=False).fit(labelled_by([[b], [a]]))
            model.pairs[a, b] = np.append(fitted.coefficients.toArray(), fitted.intercept)
    return model


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for the whole text.

    A null or empty text, or one without a letter, is ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        letters = _letters()
        found = [model.predict(profile(x or "", letters)) for x in texts]
        return pd.DataFrame({"lang": strings(x for x, _ in found), "score": [x for _, x in found]})

    return predicted.asNondeterministic()(text)
