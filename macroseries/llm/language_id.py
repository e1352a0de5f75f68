"""Language identification by naive Bayes over hashed character n-grams.

``train`` counts the n-grams of every labelled text on the executors and keeps
one log-probability per language and bucket. ``predict`` sends that matrix to
the tasks and scores texts in numpy batches. A posterior only compares the learned
languages with each other; ``with_limits`` learns how likely their texts' n-grams
are, so that texts in any other language can be told.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
BUCKETS = 1 << 14
# Characters that are hashed and scored at once.
STEP = 1 << 17
UNKNOWN = "und"
# Standard deviations that a text may lie below its language's labelled texts.
SPREAD = 4.0

_LETTER = regex.compile(r"\p{L}").search


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each a row of log-probabilities by bucket and order.

    The last column is for positions that hold no n-gram and weighs nothing.
    ``sizes`` has the smoothed number of n-grams of each language. ``limits`` has
    for each the usual log-probability per n-gram, its variance between texts, and
    the variance that a single n-gram adds; None stands for no limits.
    """

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    limits: np.ndarray | None = None


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) of neighbouring texts that together have up to STEP characters, or of a longer one."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > STEP:
            yield first, i
            first, held = i, 0
        held += len(text)
    if texts:
        yield first, len(texts)


def _positions(texts: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For steps over all characters: their text's number, and the buckets of
    the n-grams of each order that start there.

    Texts are lower-cased and kept apart by zeros, and an n-gram that touches a
    zero falls into the bucket after the last. Few texts are spread out into arrays
    at a time, which take many times the room of the texts.
    """
    gap = "\0" * (max(ORDERS) - 1)
    for first, end in _groups(texts):
        lowered = [t.lower().replace("\0", " ") + gap for t in texts[first:end]]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        owner = np.repeat(np.arange(first, end), [len(t) for t in lowered])
        for start in range(0, len(codes), STEP):
            size = min(STEP, len(codes) - start)
            window = codes[start:start + size + len(gap)]
            window = np.pad(window, (0, size + len(gap) - len(window)))
            mixed, found = np.zeros(size, dtype=np.uint32), []
            for order in range(1, max(ORDERS) + 1):
                last = window[order - 1:order - 1 + size]
                mixed = (mixed + last + np.uint32(order)) * np.uint32(2654435761)
                mixed ^= mixed >> np.uint32(15)
                if order in ORDERS:
                    there = (window[:size] != 0) & (last != 0)
                    found.append(np.where(there, mixed >> np.uint32(18), BUCKETS).astype(np.int64))
            yield owner[start:start + size], found


def train(labelled: DataFrame, text: str = "text", language: str = "lang",
          smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on every row whose text and language are not null.

    Each task sends one count per language and bucket it met. Raises
    ``ValueError`` if there is no labelled row.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, group in batch.groupby("language"):
                total = sums.setdefault(name, np.zeros(BUCKETS + 1, dtype=np.int64))
                for _, found in _positions(group["text"].tolist()):
                    for buckets in found:
                        total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
                total[BUCKETS] += len(group)  # documents, for the prior
        for name, total in sums.items():
            bucket = np.flatnonzero(total)
            yield pd.DataFrame({"language": name, "bucket": bucket.astype("int32"), "n": total[bucket]})

    counts = (labelled.select(F.col(language).alias("language"), F.col(text).alias("text"))
              .dropna().mapInPandas(count, "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        raise ValueError("no row has both a text and a language")
    languages = sorted(counts["language"].unique())
    table = np.zeros((len(languages), BUCKETS + 1))
    table[np.searchsorted(languages, counts["language"]), counts["bucket"]] = counts["n"]
    prior = np.log(table[:, BUCKETS] / table[:, BUCKETS].sum())
    grams = table[:, :BUCKETS] + smoothing
    weights = np.log(grams / grams.sum(axis=1, keepdims=True))
    return LanguageModel(languages, prior,
                         np.hstack([weights, np.zeros((len(languages), 1))]).astype(np.float32), grams.sum(axis=1))


def with_limits(labelled: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang",
                smoothing: float = 0.5) -> LanguageModel:
    """The model with limits from the labelled texts that it was trained on.

    Each text is measured as if it had not been among them, with its own n-grams
    taken out of the counts.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value, name in zip(batch["text"], batch["language"]):
                j, own = model.languages.index(name), np.zeros(BUCKETS + 1, dtype=np.int64)
                for _, found in _positions([value]):
                    for buckets in found:
                        own += np.bincount(buckets, minlength=BUCKETS + 1)
                at = np.flatnonzero(own[:BUCKETS])
                n = own[at]
                if n.sum() and _LETTER(value):
                    others = np.maximum(np.exp(model.weights[j, at].astype(float)) * model.sizes[j] - n, smoothing)
                    rows.append((name, n @ np.log(others / (model.sizes[j] - n.sum())) / n.sum(), 1 / n.sum()))
            yield pd.DataFrame(rows, columns=["language", "fit", "share"])

    found = {r["language"]: r for r in (
        labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
        .mapInPandas(measure, "language string, fit double, share double").groupBy("language")
        .agg(F.avg("fit").alias("fit"), F.var_pop("fit").alias("variance"), F.avg("share").alias("share")).collect())}
    limits = np.tile([-np.inf, 0.0, 0.0], (len(model.languages), 1))
    for j, name in enumerate(model.languages):
        if name in found:
            weights = model.weights[j, :BUCKETS].astype(float)
            chance = np.exp(weights)
            # N-grams of all orders at one place vary together.
            single = len(ORDERS) * (chance @ weights ** 2 - (chance @ weights) ** 2)
            row = found[name]
            limits[j] = row["fit"], max(row["variance"] - single * row["share"], 0.0), single
    return replace(model, limits=limits)


def _log_scores(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each text (rows) with each language, and its number of n-grams."""
    total, size = np.tile(model.prior, (len(texts), 1)), np.zeros(len(texts))
    for owner, found in _positions(texts):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        for j, row in enumerate(model.weights):
            at = row[found[0]]
            for buckets in found[1:]:
                at += row[buckets]
            total[owner[starts], j] += np.add.reduceat(at, starts, dtype=np.float64)
        size[owner[starts]] += np.add.reduceat(sum((b < BUCKETS).astype(np.int64) for b in found), starts)
    return total, size


def _posterior(total: np.ndarray) -> np.ndarray:
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def score_texts(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Posterior probability of each language (columns) for each text (rows)."""
    return _posterior(_log_scores(texts, model)[0])


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score): the likeliest language and its posterior.

    A text that is null or has no letter gives ``und`` with score 0. So does one
    whose n-grams are less likely than the model's limits allow, if it has any.
    """
    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        values = [t or "" for t in texts]
        total, size = _log_scores(values, model)
        posterior = _posterior(total)
        top = posterior.argmax(axis=1)
        known = np.array([bool(_LETTER(t)) for t in values], dtype=bool)
        if model.limits is not None and len(values):
            usual, between, single = model.limits[top].T
            size = np.maximum(size, 1)
            fit = (total[np.arange(len(top)), top] - model.prior[top]) / size
            known &= fit >= usual - SPREAD * np.sqrt(between + single / size)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        return pd.DataFrame({"lang": names[np.where(known, top, len(names) - 1)],
                             "score": np.where(known, posterior.max(axis=1), 0.0)})

    return best(text)
