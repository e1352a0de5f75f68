"""Quality rules: repetition limits and an n-gram likelihood ratio.

A text is judged by how much likelier its n-grams are in trusted texts than in
the corpus at large. N-grams are words and pairs of neighbouring words, which tell
what a text is about, and pairs of word endings, which tell flowing text from
symbol noise, tables and shouting in any language. Each kind is a multinomial over
hashed n-grams on both sides. The mean log-ratio per word pair, which does not
depend on length, is compared with one fixed threshold for every document. Everything here is built from DataFrame
functions, so it runs inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.llm.shared import fresh_name

# Buckets of each kind of n-gram, and of all: words, pairs, pairs of endings.
KIND_BUCKETS = 1 << 15
BUCKETS = 3 * KIND_BUCKETS
# N-grams that both sides are given in advance: a rare one says little.
PRIOR = 5.0
WINDOW = 5
SPACE = r"[ \t-\r]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio")


def _with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once a row, however often they are used.

    A plain projection may be merged into the next one and repeat its work; the
    output of a generator is not.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, though used many times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _positions(count: Column) -> Column:
    """0 to ``count`` - 1; empty if there are none."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _combine(left: Column, right: Column, by: int, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of each element of ``left`` and the one ``by`` further in ``right``."""
    size = F.greatest(F.size(right) - by, F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), size), F.slice(right, F.lit(by + 1), size), body)


def _covered(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs more than once."""
    def count(ordered: Column) -> Column:
        at = lambda k: F.get(ordered, k)["hash"]
        twice = F.filter(_positions(F.size(ordered)), lambda k: F.coalesce(at(k) == at(k - 1), F.lit(False))
                         | F.coalesce(at(k) == at(k + 1), F.lit(False)))
        starts = F.array_sort(F.transform(twice, lambda k: F.get(ordered, k)["start"]))
        return _bind(starts, lambda s: F.aggregate(
            _positions(F.size(s)), F.lit(0),
            lambda total, k: total + F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - F.get(s, k), F.lit(WINDOW)))))

    return _bind(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))), count)


def _ngrams(words: Column, hashes: Column, pairs: Column) -> tuple[Column, Column, Column]:
    """Hashes of the words, their pairs, and the pairs of their last two characters.

    ``hashes`` and ``pairs`` are the hashes of the words and of their pairs.
    """
    return hashes, pairs, _pairs(F.transform(words, lambda w: F.xxhash64(F.substring(w, -2, 2))))


def _bucket(ngram: Column) -> Column:
    """Bucket of an n-gram among those of its kind."""
    return ngram.bitwiseAND(F.lit(KIND_BUCKETS - 1)).cast("int")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _pairs(hashes: Column) -> Column:
    return _bind(hashes, lambda h: _combine(h, h, 1, _pair))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def ngram_log_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = 20_000) -> np.ndarray:
    """Log-probability in trusted texts minus that in all texts, by bucket.

    The counts of trusted texts are compared with those expected from all texts,
    so that n-grams too rare to tell are near 0.

    ``trusted`` has the ``doc_id`` of texts of known good quality. At most
    ``max_trusted`` of them, those with the smallest hashes, stand for the
    target; the corpus side counts every document. Without trusted texts all
    ratios are 0.
    """
    chosen = (trusted.select("doc_id").dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("trusted", F.lit(1)))
    texts = _with_computed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
                           .select("trusted", "text"), words=_words(F.col("text")))
    # A row for each word and the next one: counting needs no arrays of hashes.
    after = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    words = texts.select("trusted", F.inline(F.arrays_zip(F.col("words").alias("word"), after.alias("next"))))
    ending = lambda name: F.substring(name, -2, 2)
    kinds = [F.xxhash64("word"), _pair(F.xxhash64("word"), F.xxhash64("next")),
             _pair(F.xxhash64(ending("word")), F.xxhash64(ending("next")))]
    buckets = F.array(*[F.when(F.lit(kind == 0) | F.col("next").isNotNull(), _bucket(ngram) + F.lit(kind * KIND_BUCKETS))
                        for kind, ngram in enumerate(kinds)])
    counts = (words.select("trusted", F.explode(buckets).alias("bucket")).dropna(subset="bucket")
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted")).collect())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts:
        raw[row["bucket"]], target[row["bucket"]] = row["n"], row["n_trusted"]
    if not target.any():
        return np.zeros(BUCKETS)
    # The share of trusted text is the same for all kinds but for the ends of texts.
    return np.log((target + PRIOR) / (raw * (target.sum() / raw.sum()) + PRIOR))


def measure(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add the counts of a whole text and its mean log-ratio to every document.

    - ``n_words``, ``word_chars``: words between ASCII white space, and their
      characters.
    - ``n_symbols``: characters of ``#*$%&|<>``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in five-word windows that occur twice or more;
      windows are compared by 64-bit hash.
    - ``log_ratio``: 0 for a text of fewer than two words.

    A null text has none of anything. Columns already named so are replaced.
    """
    docs = docs.drop(*MEASURES)
    words, hashes, pairs, windows = (fresh_name(docs, n) for n in ("words", "hashes", "pairs", "windows"))
    text = F.coalesce(F.col("text"), F.lit(""))
    ratio = lambda table: lambda total, h: total + F.get(table, _bucket(h))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    out = _with_computed(docs, **{words: _words(F.col("text"))})
    out = _with_computed(out, **{hashes: _hashes(F.col(words))})
    out = _with_computed(out, **{pairs: _pairs(F.col(hashes))})
    fours = _combine(F.col(pairs), F.col(pairs), 2, lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b))
    out = _with_computed(out, **{windows: _combine(fours, F.col(hashes), 4, lambda a, b: a.bitwiseXOR(b))})
    out = _with_computed(
        out,
        n_words=F.size(words).cast("long"),
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_symbols=F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        n_dup_lines=_bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        n_repeat_words=F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered(F.col(windows)))
        .otherwise(0).cast("long"),
        log_ratio=F.when(F.size(pairs) > 0, sum(
            F.aggregate(ngrams, F.lit(0.0), ratio(F.lit(table))) for ngrams, table in zip(
                _ngrams(F.col(words), F.col(hashes), F.col(pairs)), np.split(ratios, 3))) / F.size(pairs)).otherwise(0.0))
    return out.select(*docs.columns, *MEASURES)


def judge(docs: DataFrame, ratios: np.ndarray, min_ratio: float = math.log(0.7),
          min_words: int = 10, max_repeated_percent: int = 20) -> DataFrame:
    """Add the columns of ``measure``, and the verdict, to every document.

    ``base_failed``: under ``min_words`` words, or more than
    ``max_repeated_percent`` percent of them in repeated windows. ``kept``: not
    so, and a mean log-ratio of at least ``min_ratio``. Columns already named so
    are replaced.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (measure(docs.drop("base_failed", "kept"), ratios)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_ratio)))
