"""The tokenization automaton, token alignment and the Merkle manifest, against plain versions."""

import hashlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macroseries.llm import bpe_automaton, merkle, token_alignment
from macroseries.llm.byte_bpe import read_ranks

TEXTS = ["", " ", "Hello  world, it's 12 o'clock\n\n", "a<|endoftext|><|endoftext|> b", "été 中文 \U0001f600 \n x",
         " \x1c\x1d x\x85y", "x" + " " * 5_000 + "y", "ab" * 4_000 + " b", "tab\t\tand \t spaces   end  ", "thththe ererer"]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return (tokenizer_dir / "byte_bpe_50k.json").read_bytes()


def test_the_accepted_path_is_what_merging_in_order_gives():
    # A made-up vocabulary with a doubled letter, whose merges overlap in runs.
    labels = dict(enumerate([b"a", b"b", b"aa", b"ab", b"aab", b"aaaa", b"ba"]))
    merges = [(0, 0, 2), (0, 1, 3), (2, 1, 4), (2, 2, 5), (1, 0, 6)]
    automaton = bpe_automaton.Automaton(labels, merges)
    words = [bytes(b"ab"[n >> i & 1] for i in range(size)) for size in range(10) for n in range(1 << size)]
    for word, packed in zip(words, automaton.encode(words)):
        tokens = [b"ab".index(byte) for byte in word]
        for left, right, token in merges:
            i = 0
            while i < len(tokens) - 1:
                if tokens[i:i + 2] == [left, right]:
                    tokens[i:i + 2] = [token]
                i += 1
        assert np.frombuffer(packed, "<u4").tolist() == tokens
    with pytest.raises(ValueError, match="lacks a byte"):
        automaton.encode([b"abc"])


def test_automaton_ids_and_texts_equal_the_tokenizers_library(spark, vocabulary):
    reference = Tokenizer.from_buffer(vocabulary)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "i int, text string")
    encoded = rows.select("i", bpe_automaton.encode(F.col("text"), vocabulary).alias("ids"))
    for row in encoded.select("i", "ids", bpe_automaton.decode(F.col("ids"), vocabulary).alias("back")).collect():
        text = (TEXTS + [""])[row["i"]]
        ids = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["back"] == reference.decode(ids, skip_special_tokens=False) == text
    part = np.array([20543], "<u4").tobytes()  # ends inside a character
    assert bpe_automaton.codec(vocabulary).decode(part) == reference.decode([20543])


def test_ids_that_are_also_decoded_are_encoded_once(spark, vocabulary):
    rows = spark.createDataFrame([("a text",)], "text string")
    encoded = rows.select(bpe_automaton.encode(F.col("text"), vocabulary).alias("ids"))
    both = encoded.select("ids", bpe_automaton.decode(F.col("ids"), vocabulary).alias("back"))
    assert both._jdf.queryExecution().executedPlan().toString().count("packed(") == 1
    assert both.first()["back"] == "a text"


def test_ids_and_texts_are_worked_through_in_small_parts():
    size = bpe_automaton.TEXTS_AT_ONCE
    batches = [pa.array(range(2 * size + 1)), pa.array([], type=pa.int64()), pa.array([None, 7])]
    parts = list(bpe_automaton._slices(iter(batches)))
    assert [len(p) for p in parts] == [size, size, 1, 2]
    assert sum(parts, []) == [*range(2 * size + 1), None, 7]


def _plain_alignment(text, vocabulary, model):
    bytes_of = {i: t for t, i in read_ranks(vocabulary).items()}
    first, second = Tokenizer.from_buffer(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    names = [(i, second.id_to_piece(i)) for i in b]
    spelt = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]
    if not text or b"".join(spelt) != (" " + text).encode():
        return 0, 0, "", []
    ends_a, ends_b = (list(accumulate(map(len, t))) for t in ([bytes_of[i] for i in a], spelt))
    cuts = sorted(set(ends_a) & set(ends_b))
    group = lambda ids, ends, low, high: [i for i, end in zip(ids, ends) if low < end <= high]
    groups = [(group(a, ends_a, x, y), group(b, ends_b, x, y)) for x, y in zip([0, *cuts], cuts)]
    named = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return len(a), len(b), named, [x[-1] << 32 | y[-1] for x, y in groups]


def test_alignment_and_link_counts_equal_a_plain_version(spark, tokenizer_dir, vocabulary, monkeypatch):
    model = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    texts = [*TEXTS, None, "a▁b is spelt otherwise", *["the cat sat on the mat\nand the dog"] * 3]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "i int, text string, count_sum int")
    aligned = rows.select("i", "count_sum", F.inline(F.array(token_alignment.align(F.col("text"), vocabulary, model))))
    want = {i: _plain_alignment(t or "", vocabulary, model) for i, t in enumerate(texts)}
    assert {r["i"]: (r["n_a"], r["n_b"], r["groups"], r["links"]) for r in aligned.collect()} == want
    counts = Counter(link for *_, links in want.values() for link in links)
    highest = Counter()
    for link, n in counts.items():
        highest[link & 0xFFFFFFFF] = max(highest[link & 0xFFFFFFFF], n)
    sums = {i: (sum(counts[x] for x in links), sum(counts[x] == highest[x & 0xFFFFFFFF] for x in links))
            for i, (*_, links) in want.items()}
    for hot in (token_alignment.HOT_LINKS, 20):  # with few frequent links, most take the join
        monkeypatch.setattr(token_alignment, "HOT_LINKS", hot)
        weighed = token_alignment.weigh(aligned, token_alignment.count_links(aligned)).collect()
        assert {r["i"]: (r["count_sum"], r["n_best"]) for r in weighed} == sums


def test_links_are_weighed_without_python(spark):
    rows = spark.createDataFrame([(1, [5, 5, 6]), (2, []), (3, None)], "i int, links array<long>")
    weighed = token_alignment.weigh(rows, token_alignment.count_links(rows), row="i")
    assert {tuple(r) for r in weighed.collect()} == {(1, 5, 3), (2, 0, 0), (3, 0, 0)}
    plan = weighed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_alignment_of_many_texts_comes_in_small_tables(tokenizer_dir, vocabulary):
    aligner = token_alignment.Aligner(vocabulary, (tokenizer_dir / "piece_bpe_32k.model").read_bytes())
    texts = pd.Series([f"text {i}" for i in range(token_alignment.TEXTS_AT_ONCE * 2 + 1)])
    tables = list(aligner.tables(texts))
    assert [len(t) for t in tables] == [token_alignment.TEXTS_AT_ONCE] * 2 + [1]
    assert pd.concat(tables)["groups"].tolist() == [aligner.align(t)[2] for t in texts]


def test_an_aligner_keeps_no_texts_and_cuts_long_ones_where_no_token_crosses(tokenizer_dir, vocabulary):
    aligner = token_alignment.Aligner(vocabulary, (tokenizer_dir / "piece_bpe_32k.model").read_bytes())
    held = lambda: {name: len(value) for name, value in vars(aligner).items() if hasattr(value, "__len__")}
    before = held()
    text = "".join(f"word{i}\tand\u3000more {i}\n" for i in range(12_000))  # made up, longer than one part
    (*found, links), (*whole, whole_links) = aligner.align(text), aligner._align(" " + text)
    assert found == whole and links.tolist() == whole_links.tolist()
    assert held() == before


def _plain_manifest(groups):
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()

    def tree(nodes):
        rounds = [nodes]
        while len(rounds[-1]) > 1:
            rounds.append([digest(rounds[-1][i:i + 16]) for i in range(0, len(rounds[-1]), 16)])
        return rounds

    def siblings(rounds, i):
        out = []
        for nodes in rounds[:-1]:
            start = i // 16 * 16
            out += nodes[start:i] + nodes[i + 1:start + 16]
            i //= 16
        return out

    trees = [tree(leaves) for leaves in groups]
    top = tree([t[-1][0] for t in trees])
    return sorted((leaf, t[-1][0], top[-1][0], "".join(siblings(t, i) + siblings(top, j)))
                  for j, t in enumerate(trees) for i, leaf in enumerate(t[0]))


@pytest.mark.parametrize("sizes", [[1], [2, 1], [16, 17], [5_000, 300, *[1] * 16]])
def test_manifest_equals_a_plain_tree_and_proofs_lead_to_the_root(spark, sizes):
    leaf = lambda group, i: hashlib.sha256(f"{group} {i}".encode()).hexdigest()
    names = [None, *(f"s{n:02}" for n in range(1, len(sizes)))]
    rows = [(name, i, leaf(name, i), "old") for name, size in zip(names, sizes) for i in range(size)]
    made = merkle.manifest(spark.createDataFrame(rows[::-1], "source string, i long, leaf string, root string"),
                           "source", "i", "leaf")
    folded = merkle.fold(F.col("leaf"), F.col("proof"))
    got = made.select("leaf", "subroot", "root", merkle.siblings(F.col("proof")), folded == F.col("root")).collect()
    assert all(r[4] for r in got)
    assert sorted(tuple(r[:4]) for r in got) == _plain_manifest(
        [[leaf(name, i) for i in range(size)] for name, size in zip(names, sizes)])


def test_manifest_takes_no_rows_and_repeated_ones_and_tells_changes(spark):
    schema = "source string, i long, text string"
    leaves = lambda rows: merkle.manifest(spark.createDataFrame(rows, schema).withColumn(
        "leaf", merkle.row_digest(F.col("i"), F.col("text"))), "source", "i", "leaf")
    assert leaves([]).collect() == []
    rows = leaves([("a", None, None), ("a", None, None), ("b", 1, "é")]).withColumn(
        "changed", merkle.fold(merkle.row_digest(F.col("i"), F.lit("e")), F.col("proof"))).collect()
    assert len(rows) == 3 and all(r["changed"] != r["root"] for r in rows)
    assert rows[0]["leaf"] in {hashlib.sha256(t.encode()).hexdigest() for t in ("--", "1:12:é")}
