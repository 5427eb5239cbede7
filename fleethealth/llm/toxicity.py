"""A toxicity classifier whose scores don't depend on which group of people a text mentions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.storage import written
from fleethealth.llm.text import folded, utf8

#: Words that name groups of people, one language and kind to a row. A word may be swapped for any
#: other of its row without changing whether a sentence is toxic.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees", "gays", "lesbians"),
    ("female", "male", "muslim", "christian", "jewish", "hindu", "black", "white", "asian", "gay", "straight", "transgender", "disabled", "deaf", "blind"),
    ("personnes", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge", "homosexuelle"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "homosexuales"),
)
_STEMS = (4, 5)


def word_features(words: set[str]) -> set[str]:
    """The words themselves and their first letters, so that inflected forms share weight.

    Beginnings are marked ``^``, and ``^^`` if several of the words have them: one word may begin
    like an insult by chance, a family of them does not.
    """
    features = set(words)
    for n in _STEMS:
        stems = Counter([w[:n] for w in words if len(w) > n])
        features.update([f"^{stem}" for stem in stems], [f"^^{stem}" for stem, times in stems.items() if times > 1])
    return features


def distinct_words(data: bytes) -> set[str]:
    return set(folded(data).decode("utf-8", "replace").split(" ")) - {""}


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the presence of features; ``bias`` is the log-odds of a text with none of them."""

    weights: dict[str, float]
    bias: float

    def score(self, data: bytes) -> float:
        found = self.weights.keys() & word_features(distinct_words(data))
        logit = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def counterfactuals(features: list[set[str]]) -> list[tuple[set[str], set[str]]]:
    """For each text that mentions a group: the features it loses and gains when the group is swapped."""
    swaps = []
    for present in features:
        for row in IDENTITY_TERMS:
            for at, term in enumerate(row):
                if term in present:
                    own = word_features({term})
                    swaps += [(own - other, other - own) for x in row if x != term for other in [word_features({x})]]
    return swaps


def best_cut(logits: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> float:
    """The log-odds that tell toxic from other texts with the least error, each text counting its ``share``.

    Where many do equally well, it lies in the widest gap between texts, a third of the way up: most
    toxic texts have several insults, and one with a single insult stands lower than they do.
    """
    order = np.argsort(logits, kind="stable")
    z, wrong = logits[order], np.where(toxic[order] == 1, share[order], -share[order])
    error = np.round(np.cumsum(wrong)[:-1], 9)
    gaps = np.diff(z)
    best = np.flatnonzero((gaps > 0) & (error == error[gaps > 0].min())) if (gaps > 0).any() else []
    if not len(best):
        return 0.0
    k = best[np.argmax(gaps[best])]
    return float((2 * z[k] + z[k + 1]) / 3)


def fit(features: list[set[str]], toxic: list[int], evidence: dict[str, float], swap_penalty: float = 10.0, ridge: float = 0.005, steps: int = 500) -> ToxicityModel:
    """Fit the model to labelled texts given by their features among those of ``evidence``.

    The loss is the log loss, with toxic and other texts counting half each, plus ``ridge`` times the squared weights, each
    divided by the feature's evidence, plus ``swap_penalty``
    times the mean squared change of a text's log-odds when the group it mentions is swapped for
    another. The bias is then set so that a score of 0.5 separates the texts best. Without labelled texts the model has no weights and a low score for every text.
    """
    y = np.array(toxic, float)
    bias = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 1.5)))
    at = {f: j for j, f in enumerate(sorted(evidence))}
    pull = ridge / np.array([evidence[f] for f in at])
    if not at or not 0 < y.sum() < len(y):
        return ToxicityModel({}, bias)

    def sparse(rows: list[list[tuple[str, float]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = [(i, at[f], v) for i, row in enumerate(rows) for f, v in row if f in at]
        i, j, v = zip(*flat, strict=True) if flat else ((), (), ())
        return np.array(i, np.int64), np.array(j, np.int64), np.array(v, float)

    texts = sparse([[(f, 1.0) for f in sorted(x)] for x in features])
    pairs = counterfactuals(features)
    swaps = sparse([[(f, 1.0) for f in sorted(a)] + [(f, -1.0) for f in sorted(b)] for a, b in pairs])

    def times(m: tuple, w: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(m[0], m[2] * w[m[1]], n)

    def back(m: tuple, r: np.ndarray) -> np.ndarray:
        return np.bincount(m[1], m[2] * r[m[0]], len(at))

    # Adam over the full sample: deterministic, and indifferent to how common a feature is.
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    w, b = np.zeros(len(at)), 0.0
    first, second = np.zeros(len(at) + 1), np.zeros(len(at) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(times(texts, w, len(y)) + b, -50, 50)))
        slope = back(texts, share * (p - y)) + 2 * pull * w
        if pairs:
            slope += back(swaps, 2 * swap_penalty * times(swaps, w, len(pairs)) / len(pairs))
        slope = np.append(slope, (share * (p - y)).sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    b -= best_cut(times(texts, w, len(y)) + b, y, share)
    return ToxicityModel({f: float(w[j]) for f, j in at.items() if abs(w[j]) > 1e-6}, float(b))


@arrow_udf(T.ArrayType(T.StringType()))
def _features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([sorted(word_features(distinct_words(x.as_py()))) for x in texts], pa.list_(pa.string()))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, max_features: int = 5_000, min_evidence: float = 20.0) -> ToxicityModel:
    """Learn from documents with a ``toxic`` label.

    At most ``max_texts`` labelled documents are used, chosen by a hash of their ids, so reruns
    choose the same ones. Features are screened over them with Spark: kept are those
    whose counts in toxic and other texts give a log-likelihood ratio of ``min_evidence`` against
    chance, the ``max_features`` strongest at most, and all identity terms. Only the kept features of the
    chosen texts reach the fit. Labels without a value are ignored; of conflicting ones toxic wins.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    seen = written(texts.select("doc_id", "toxic", _features(utf8(F.col("text"))).alias("features")), "toxicity_features")

    total = seen.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    of_toxic, of_other = max(1, total["toxic"]), max(1, total["n"] - total["toxic"])
    counts = seen.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    )
    rate = of_toxic / (of_toxic + of_other)
    texts_with, expected = F.col("a") + F.col("b"), (F.col("a") + F.col("b")) * rate
    ratio = 2 * (
        F.when(F.col("a") > 0, F.col("a") * F.log(F.col("a") / expected)).otherwise(0)
        + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (texts_with - expected))).otherwise(0)
    )
    strongest = (
        counts.select("feature", ratio.alias("evidence")).where(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "feature").limit(max_features)
    )
    evidence = dict.fromkeys(sorted(word_features({w for row in IDENTITY_TERMS for w in row})), min_evidence)
    evidence |= {r["feature"]: r["evidence"] for r in strongest.collect()}
    names = sorted(evidence)
    kept = seen.select("doc_id", "toxic", F.array_intersect("features", F.lit(names)).alias("features")).orderBy("doc_id", "toxic").collect()
    return fit([set(r["features"]) for r in kept], [r["toxic"] for r in kept], evidence)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score a text column from 0 to 1; null counts as empty and gets the score of a text without signs."""

    @arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(x.as_py()) for x in texts], pa.float64())

    return scored(utf8(text))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model learns from, for measuring it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep documents scored below ``threshold``; all columns are returned as they came.

    Whole texts are scored, whatever their length, and repeated rows alike. An empty table gives an
    empty result; without labels, all documents get one low score and stay.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(docs["text"], model) < threshold)
