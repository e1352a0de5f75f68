"""Operators on documents, against brute force or held-out rows."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from macroseries.llm import html_text, language_id, language_model, quality_rules, simhash


def _measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_a_plain_count(spark, docs):
    more = spark.createDataFrame([(20, "a b c d e\na b c d e\n x y z <|> a b c d e f"), (21, "one")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(more)
    assert not quality_rules.ngram_log_ratios(rows.where("false"), rows.select("doc_id")).any()
    ratios = quality_rules.ngram_log_ratios(rows, rows.where("doc_id < 3").select("doc_id"))
    out = quality_rules.judge(rows, ratios).collect()
    assert len(out) == rows.count()
    for r in out:
        assert _measures(r.text) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    kept = {r.doc_id for r in out if r.kept}
    assert {1, 2} <= kept and not kept & {3, 4, 5, 7, 21}


def test_spam_with_ordinary_word_endings_is_dropped(spark):
    rng = np.random.default_rng(8)
    # Made-up words: both kinds of text end their words alike.
    texts = [" ".join(f"{kind}{a}{e}" for a, e in zip(rng.integers(0, 40, 80), rng.choice(["ing", "ed", "er"], 80)))
             for kind in ("prose", "casino") for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = quality_rules.ngram_log_ratios(docs, docs.where("doc_id < 30"))
    assert {r.doc_id for r in quality_rules.judge(docs, ratios).where("kept").collect()} == set(range(60))


def test_quality_plans_have_no_python(docs):
    plan = quality_rules.judge(docs, np.zeros(quality_rules.BUCKETS))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_languages_of_held_out_texts(spark, docs):
    words = {"en": "the of and to with from that this", "fr": "le les des une est pour dans été", "de": "der die und nicht ist ein mit für"}
    rng = np.random.default_rng(1)
    rows = [(" ".join(rng.choice(w.split(), 20)), lang) for lang, w in words.items() for _ in range(30)]
    model = language_id.train(spark.createDataFrame(rows[::2], "text string, lang string"))
    found = spark.createDataFrame(rows[1::2], "text string, lang string").select("lang", language_id.predict(F.col("text"), model).alias("p"))
    assert found.where("lang = p.lang and p.score between 0 and 1").count() == len(rows) // 2
    blank = docs.select("doc_id", language_id.predict(F.col("text"), model).alias("p")).where("p.lang = 'und' and p.score = 0")
    assert {r.doc_id for r in blank.collect()} == {3, 4, 5, 7}
    with pytest.raises(ValueError):
        language_id.train(docs.where("false"))


def test_scoring_many_texts_takes_no_more_memory_than_scoring_few():
    weights = np.random.default_rng(2).random((2, language_id.BUCKETS + 1)).astype(np.float32)
    weights[:, -1] = 0
    model = language_id.LanguageModel(["en", "fr"], np.zeros(2), weights, np.ones(2))
    # Made-up texts: one longer than a step, empty ones, and many short ones.
    texts = ["", "no\0gap é " * 40_000, "", *[f"text {i} of many " * 100 for i in range(4_000)]]
    tracemalloc.start()
    try:
        total, size = language_id._log_scores(texts, model)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * sum(map(len, texts))
    for i in (0, 1, 2, 3, 2_000, len(texts) - 1):
        alone = language_id._log_scores([texts[i]], model)
        assert np.allclose(total[i], alone[0][0], rtol=1e-12) and size[i] == alone[1][0]


def test_texts_in_a_language_that_was_not_learned_are_dropped(spark):
    words = {"en": "the of and to with from that this", "fr": "le les des une est pour dans été",
             "fi": "ja hän että kylä työ myös yöllä käydä"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(words[lang].split(), int(rng.integers(10, 200)))), lang if i < 200 and lang != "fi" else None)
            for i, lang in enumerate(["en", "fr"] * 120 + ["fi"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in kept} == {i: ["en", "fr"][i % 2] for i in range(240)}


def test_near_duplicates_equal_a_pairwise_search(spark):
    # Chains of fingerprints a few bits apart, beside unrelated ones.
    rng = np.random.default_rng(5)
    marks = [int(x) for x in rng.integers(0, 1 << 63, 60)]
    for _ in range(400):
        base = marks[int(rng.integers(len(marks)))]
        marks.append(base ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    marks = sorted({m - (1 << 64) if m >> 63 else m for m in marks})
    root = {m: m for m in marks}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m

    for i, a in enumerate(marks):
        for b in marks[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    frame = spark.createDataFrame([(m,) for m in marks], "mark long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.linked_marks(frame, 2)).collect()}
    assert {m: found.get(m, m) for m in marks} == {m: find(m) for m in marks}


def test_one_document_of_each_group_stays(docs):
    out = simhash.near_duplicates(docs, 3, 2).toPandas()
    assert len(out) == docs.count()
    assert out.set_index("doc_id")["component_id"].loc[[2, 4, 5]].tolist() == [1, 3, 3]
    kept = simhash.deduplicate(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 3, 6, 7, 8]
    assert simhash.deduplicate(docs.where("false"), 3, 2).count() == 0


def test_different_texts_stay_though_they_share_an_id_or_have_none(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, words("a")), (None, words("b")), (None, words("b")), (1, words("c")), (1, words("d")), (2, words("d")),
            (3, words("a"))]
    kept = simhash.deduplicate(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (1, "c"), (1, "d"), (3, "a")]


def test_word_scores_equal_a_plain_count_and_the_model_beats_them(spark, docs):
    rng = np.random.default_rng(2)
    # Two made-up languages that share no word: the words before tell which comes next.
    rows = [(100 + i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 30, 60)), "en") for i in range(200)]
    corpus = docs.select("doc_id", "text", "score").union(
        spark.createDataFrame(rows, "doc_id long, text string, l string").select("doc_id", "text", F.lit(0.0)))
    corpus = corpus.withColumn("training", F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True)))
    out = language_model.score(corpus.withColumn("copy", F.col("text")), language_model.train(corpus, "training")).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    count = Counter(w for r in corpus.where("training").collect() for w in tokens(r.text))
    total = sum(count.values()) + len(count) + 1
    assert len(out) == corpus.count()
    for r in out:
        words = tokens(r.copy)
        assert (r.n_tokens, r.n_known) == (len(words), sum(count[w] > 0 for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / total) for w in words))
    held_out = [r for r in out if not r.training and r.doc_id >= 100]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_class_probabilities_equal_a_plain_softmax_and_learn():
    rng = np.random.default_rng(9)
    model = language_model.Softmax.untrained(8, np.arange(language_model.CLASSES))
    model.weights[:] = rng.normal(size=model.weights.shape)
    features = (rng.integers(0, 256, (3, 20)) + 256 * np.arange(3)[:, None]).astype(np.int32)
    found = np.stack([model.log10(features, np.full(20, c)) for c in range(language_model.CLASSES)])
    assert (10.0 ** found).sum(axis=0) == pytest.approx(np.ones(20), rel=1e-4)

    def log_softmax(table, at, token):
        logits = model.bias[table] + sum(model.weights[f * language_model.FEATURE_ROWS + table] for f in features[:, token])
        return math.log10(math.exp(logits[at]) / sum(map(math.exp, logits)))

    for c in range(language_model.CLASSES):
        group, member = divmod(c, language_model.MEMBERS)
        assert found[c] == pytest.approx([log_softmax(0, group, t) + log_softmax(group + 1, member, t) for t in range(20)], abs=1e-4)
    classes = rng.integers(0, language_model.CLASSES, 20)
    before = model.log10(features, classes).sum()
    squares, seen = np.zeros(len(model.weights), dtype=np.float32), np.zeros(len(model.weights), dtype=np.int64)
    for _ in range(20):
        model.follow_gradient(features, classes, squares, seen, 0.1)
    assert model.log10(features, classes).sum() > before / 2 and seen.sum() == 20 * 20 * 2 * 3


def test_pipeline_stages_leave_columns_with_clashing_names_alone(spark, tmp_path):
    rng = np.random.default_rng(10)
    words = "the of and to with from that this river stone bridge market winter garden letter music".split()
    texts = [" ".join(rng.choice(words, 80)) for _ in range(60)]
    docs = spark.createDataFrame(
        [(i, t, "en", "web", len(t), "a", -1, "b", "c", "d") for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words long, _found string, "
        "found string, others string")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert sorted(out.collect()) == sorted(docs.collect()), stage.__name__
    _, pack = corpus_pipeline.STAGES[-1]
    assert {r.doc_id for r in pack(spark, docs, str(tmp_path)).collect()} == set(range(60))


def test_only_the_article_of_a_page_is_kept(spark):
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>"
            "<article><h1>Head &amp; line</h1><p><b>First  part<br>of it<p>Second</p></article><footer>Foot</footer></body></html>")
    pages = spark.createDataFrame([(page,)] * 20 + [(None,), ("",)], "html string")
    texts = [r[0] for r in pages.select(html_text.extract(F.col("html"), html_text.train(pages))).collect()]
    assert texts == ["Head & line\nFirst part of it\nSecond"] * 20 + ["", ""]
    assert html_text.main_text(page, html_text.train(pages.where("false"))) == texts[0]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=story>{}</div>", "<div>{}</div>"])
def test_lists_of_an_article_stay_though_other_pages_have_only_menus(spark, around):
    menu = "<nav><ul>" + "".join(f"<li><a href=/{i}>Menu {i}</a></li>" for i in range(6)) + "</ul></nav>"
    body = "<h1>Head line</h1>" + "<p>The first cars crossed the new bridge at noon, after two years of work on it.</p>" * 3
    items = ["Flour", "Two eggs", "A spoon of sugar, or a little more if the fruit is sour"]
    article = around.format(body + "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>")
    pages = spark.createDataFrame([(f"<html><body>{menu}<article>{body}</article><footer>Foot</footer></body></html>",)] * 200, "html string")
    text = html_text.main_text(f"<html><body>{menu}{article}<footer>Foot</footer></body></html>", html_text.train(pages))
    assert text.split("\n")[-3:] == items and "Menu" not in text


@pytest.mark.parametrize("texts, trained", [(0, 0), (40, 2), (3, 0)])
def test_language_model_takes_tasks_without_training_text(spark, texts, trained):
    rows = [(i, f"some words {i}", i < trained) for i in range(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(8, "doc_id")
    scored = language_model.score(docs, language_model.train(docs, "training")).collect()
    assert len(scored) == texts and all(r["n_tokens"] == 4 and r["score"] < 0 for r in scored)
