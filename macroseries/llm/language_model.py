"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is that of its class, given the words before it, times
that of the word within its class. The class is chosen in two steps, each a softmax
over a few: first a group of classes, then one of the group. Both rest on hashed
features: the previous word, the one before it (a skip), and both together. Tasks
follow the gradient over their own texts, and Spark averages their weights. The
word factor follows from corpus counts alone.

The more text there is to learn from, the more rows the table of weights has, so
that fewer features share one.

Frequent words are classes of their own, other words share a class by their last
two bytes. A bounded table of the most frequent words is sent to the tasks. The
rarer ones meet their counts in a join, so the vocabulary may grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.llm.shared import fresh_name
from macroseries.session import materialise

# What closes a text; no word can be equal to it.
END = b"\n"
WORD_CLASSES, ENDING_CLASSES = 32, 31
CLASSES = WORD_CLASSES + ENDING_CLASSES + 1
GROUPS = 8
MEMBERS = CLASSES // GROUPS
# Weights of a feature: one row for the group, and one for the members of each group.
FEATURE_ROWS = GROUPS + 1
ORDERS = 3
# Each order has as many features as the root of the number of training tokens, to
# a power of two. The largest table takes 113 MB, so that it fits into every task.
MIN_BITS, MAX_BITS = 8, 17
# Words that make up at least one part in so many of the corpus are sent to the
# tasks, so there can be no more of them than this.
HOT_WORDS = 1 << 20
STEP = 1 << 13


class _Numbers(dict):
    """Numbers keys in the order in which they first come up."""

    def __missing__(self, key: bytes) -> int:
        self[key] = len(self)
        return self[key]


@dataclass(frozen=True)
class Tokens:
    """Texts as numbers of distinct words, with hashes and endings of these."""

    hashes: np.ndarray
    endings: np.ndarray
    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pd.Series) -> Tokens:
        numbers, parts = _Numbers(), []
        for text in texts:
            words = (text or "").encode().lower().split()
            words.append(END)
            parts.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), dtype=np.uint64, count=len(numbers))
        endings = np.fromiter((int.from_bytes(w[-2:]) for w in numbers), dtype=np.int32, count=len(numbers))
        return cls(hashes.view(np.int64), endings, np.concatenate(parts or [np.empty(0, np.int32)]),
                   np.array([len(p) for p in parts], dtype=np.int64))

    def features(self, bits: int) -> np.ndarray:
        """Numbers of the features that speak for each token; each order has 2 ** ``bits``."""
        hashes = self.hashes.view(np.uint64)[self.words]
        first = np.cumsum(self.sizes) - self.sizes
        one = np.concatenate([[np.uint64(0)], hashes[:-1]])
        one[first] = 0
        two = np.concatenate([[np.uint64(0)], one[:-1]])
        two[first] = 0
        mixed = [one, two ^ np.uint64(0x9E3779B97F4A7C15), one * np.uint64(31) + two]
        return np.stack([(m * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int32)
                         + np.int32(i << bits) for i, m in enumerate(mixed)])


@dataclass(frozen=True)
class Classes:
    """Class of a word, by its hash if it is frequent, else by its ending."""

    words: dict[int, int]
    endings: dict[int, int]

    def of(self, tokens: Tokens) -> np.ndarray:
        own, shared, rest = self.words.get, self.endings.get, CLASSES - 1
        return np.array([own(h, -1) if h in self.words else shared(e, rest)
                         for h, e in zip(tokens.hashes.tolist(), tokens.endings.tolist())], dtype=np.int32)


@dataclass(frozen=True)
class Choices:
    """What is chosen for some tokens: a group for each, then a member for each.

    ``rows`` are the rows of weights that speak for a choice, by order of feature,
    and ``tables`` the row of the bias.
    """

    rows: np.ndarray
    tables: np.ndarray
    chosen: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, classes: np.ndarray) -> Choices:
        group, member = np.divmod(classes, MEMBERS)
        rows = features * FEATURE_ROWS
        return cls(np.hstack([rows, rows + 1 + group]), np.concatenate([np.zeros_like(group), group + 1]),
                   np.concatenate([group, member]))


@dataclass(frozen=True)
class Softmax:
    """Weights of the choices: ``bias`` has a row for groups and one for each group's members."""

    bits: int
    bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, bits: int, totals: np.ndarray) -> Softmax:
        """Classes are as likely as their tokens, ``totals``, make them."""
        members = (totals + 1).reshape(GROUPS, MEMBERS)
        groups = members.sum(axis=1)
        bias = np.log(np.vstack([groups / groups.sum(), members / groups[:, None]])).astype(np.float32)
        return cls(bits, bias, np.zeros(((ORDERS << bits) * FEATURE_ROWS, MEMBERS), dtype=np.float32))

    def likely(self, choices: Choices) -> np.ndarray:
        """Probability of everything that could be chosen, a row for each choice."""
        out = self.bias.take(choices.tables, axis=0)
        for rows in choices.rows:
            out += self.weights.take(rows, axis=0)
        np.exp(out.clip(-40, 40, out=out), out=out)
        out /= (out @ np.ones(MEMBERS, dtype=np.float32))[:, None]
        return out

    def log10(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log-probability of each token's class."""
        choices = Choices.of(features, classes)
        found = np.log10(self.likely(choices)[np.arange(len(choices.chosen)), choices.chosen])
        return found[:len(classes)] + found[len(classes):]

    def follow_gradient(self, features: np.ndarray, classes: np.ndarray, squares: np.ndarray, seen: np.ndarray,
                        rate: float) -> None:
        """One step over some tokens, with a rate of its own for each row of weights."""
        choices = Choices.of(features, classes)
        gradient = self.likely(choices)
        gradient[np.arange(len(choices.chosen)), choices.chosen] -= 1
        for rows in choices.rows:
            order = np.argsort(rows)
            ordered = rows[order]
            first = np.flatnonzero(np.diff(ordered, prepend=-1))
            total = np.add.reduceat(gradient.take(order, axis=0), first, axis=0)
            rows = ordered[first]
            squares[rows] += np.einsum("nk,nk->n", total, total)
            total *= (rate / np.sqrt(squares[rows] + 1e-6))[:, None]
            self.weights[rows] = self.weights.take(rows, axis=0) - total
            seen[rows] += np.diff(first, append=len(ordered))


@dataclass(frozen=True)
class MaxentModel:
    """A trained model.

    ``counts`` is the table (word, n, n_all) of word hashes, with their number in
    training texts and in all; ``hot`` and ``hot_n`` are its most frequent part.
    """

    train_tokens: int
    vocabulary: int
    counts: DataFrame
    hot: np.ndarray
    hot_n: np.ndarray
    classes: Classes
    class_size: np.ndarray
    softmax: Softmax


def count_words(docs: DataFrame, text: str, training: str) -> DataFrame:
    """Table (word, ending, n, n_all) of every distinct word of all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = Tokens.of(batch["text"])
            every = np.bincount(tokens.words, minlength=len(tokens.hashes))
            learn = tokens.words[np.repeat(batch["training"].to_numpy(dtype=bool), tokens.sizes)]
            yield pd.DataFrame({"word": tokens.hashes, "ending": tokens.endings, "n_all": every,
                                "n": np.bincount(learn, minlength=len(tokens.hashes))})

    return materialise(
        docs.select(F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
        .mapInPandas(count, "word long, ending int, n_all long, n long")
        .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"), F.sum("n_all").alias("n_all")),
        "words")


def train(docs: DataFrame, training: str, text: str = "text", rate: float = 0.3) -> MaxentModel:
    """Fit the model on all rows whose boolean column ``training`` is true.

    Words are split at ASCII white space, with A-Z in lower case, and each text
    is closed by one end token. A null text counts as empty. Without training
    rows every word is unknown and all classes are equally likely.
    """
    counts = count_words(docs, text, training)
    known = counts.where("n > 0")
    top = known.orderBy(F.desc("n"), "word").limit(WORD_CLASSES).collect()
    words = {r["word"]: i for i, r in enumerate(top)}
    endings = {r["ending"]: WORD_CLASSES + i for i, r in enumerate(
        known.where(~F.col("word").isin(list(words))).groupBy("ending").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "ending").limit(ENDING_CLASSES).collect())}
    classes = Classes(words, endings)
    total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in (known.groupBy(F.when(F.col("word").isin(list(words)), F.col("word")).alias("word"),
                            F.when(F.col("ending").isin(list(endings)), F.col("ending")).alias("ending"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()):
        at = words.get(r["word"], endings.get(r["ending"], CLASSES - 1))
        total[at] += r["n"]
        distinct[at] += r["v"]
    bits = int(np.clip(np.log2(total.sum() + 1) // 2, MIN_BITS, MAX_BITS))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        softmax = Softmax.untrained(bits, total)
        squares = np.zeros(len(softmax.weights), dtype=np.float32)
        seen = np.zeros(len(softmax.weights), dtype=np.int64)
        for batch in batches:
            tokens = Tokens.of(batch["text"])
            features, target = tokens.features(bits), classes.of(tokens)[tokens.words]
            for start in range(0, len(target), STEP):
                part = slice(start, start + STEP)
                softmax.follow_gradient(features[:, part], target[part], squares, seen, rate)
        rows = np.flatnonzero(seen)
        if not len(rows):
            return  # this task had no text to learn from
        yield pd.DataFrame({"row": rows, "seen": seen[rows], "weight": list(softmax.weights[rows] * seen[rows, None])})

    mean = [(F.sum(F.col("weight")[i]) / F.sum("seen")).cast("float").alias(f"w{i}") for i in range(MEMBERS)]
    learned = (docs.where(F.col(training)).select(F.col(text).alias("text"))
               .mapInPandas(learn, "row long, seen long, weight array<float>")
               .groupBy("row").agg(*mean).toArrow())
    softmax = Softmax.untrained(bits, total)
    softmax.weights[learned["row"].to_numpy()] = np.column_stack([learned[f"w{i}"].to_numpy() for i in range(MEMBERS)])
    every = counts.agg(F.sum("n_all")).first()[0] or 0
    hot = counts.where(F.col("n_all") * HOT_WORDS >= every).select("word", "n").toPandas().sort_values("word")
    return MaxentModel(int(total.sum()), int(distinct.sum()), counts.select("word", "n"),
                       hot["word"].to_numpy(dtype=np.int64), hot["n"].to_numpy(dtype=np.int64),
                       classes, total + distinct + 1, softmax)


def score(docs: DataFrame, model: MaxentModel, text: str = "text") -> DataFrame:
    """Replace the text of every row by its scores, and keep all other columns.

    - ``n_tokens``, ``n_known``: tokens, and those that occur in training texts.
    - ``base_score``: log10 probability by add-one word counts alone.
    - ``score``: log10 probability by the model.

    Columns already named so are replaced. A null text counts as empty, which is
    one end token.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "score")
    others = [c for c in docs.columns if c != text]
    row, part = fresh_name(docs, "row"), fresh_name(docs, "part")
    hot, hot_n, classes, softmax = model.hot, model.hot_n, model.classes, model.softmax
    log_size = np.log10(model.class_size)

    @F.pandas_udf("tokens long, known long, words double, context double, rare array<long>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        tokens = Tokens.of(texts)
        features, target = tokens.features(softmax.bits), classes.of(tokens)[tokens.words]
        chance = np.empty(len(target))
        for start in range(0, len(target), STEP):
            step = slice(start, start + STEP)
            chance[step] = softmax.log10(features[:, step], target[step])
        place = np.searchsorted(hot, tokens.hashes).clip(max=len(hot) - 1)
        found = hot[place] == tokens.hashes
        n = np.where(found, hot_n[place], 0)
        first = np.cumsum(tokens.sizes) - tokens.sizes
        rare = ~found[tokens.words]
        cuts = np.add.reduceat(rare.astype(np.int64), first).cumsum()[:-1]
        return pd.DataFrame({
            "tokens": tokens.sizes, "known": np.add.reduceat((n > 0).astype(np.int64)[tokens.words], first),
            "words": np.add.reduceat(np.log10(n + 1.0)[tokens.words], first),
            "context": np.add.reduceat(chance - log_size[target], first),
            "rare": pd.Series(np.split(tokens.hashes[tokens.words[rare]], cuts), dtype=object)})

    judged = materialise(docs.select(
        *others, F.monotonically_increasing_id().alias(row), judge(F.coalesce(text, F.lit(""))).alias(part)), "judged")
    rare = (judged.select(F.col(row).alias("row"), F.explode(F.col(part)["rare"]).alias("word"))
            .join(model.counts.where("n > 0"), "word")
            .groupBy("row").agg(F.struct(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("words"))
                                .alias("more")))
    more = fresh_name(judged, "more")
    judged = judged.join(rare.select(F.col("row").alias(row), F.col("more").alias(more)), row, "left")
    tokens = F.col(part)["tokens"]
    words = F.col(part)["words"] + F.coalesce(F.col(more)["words"], F.lit(0.0))
    size = float(np.log10(model.train_tokens + model.vocabulary + 1))
    return judged.select(
        *others, tokens.alias("n_tokens"),
        (F.col(part)["known"] + F.coalesce(F.col(more)["known"], F.lit(0))).alias("n_known"),
        (words - tokens * size).alias("base_score"), (words + F.col(part)["context"]).alias("score"))
