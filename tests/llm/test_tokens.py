"""Tokenisation, packing and the scan of flat token files."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macroseries.llm import byte_bpe, packing, separator_scan

TEXTS = ["", "Hello  world, it's 12 o'clock\n\n", "<|endoftext|> été 中文 \U0001f600", " \x1c\x1d x\x85y",
         "x" + " " * 5_000 + "y", "a" * 7_000 + " b", "tab\t\tand  spaces   end  "]


def test_ids_equal_the_tokenizer_file_and_decode_to_the_text(tokenizer_dir):
    content = (tokenizer_dir / "byte_bpe_50k.json").read_bytes()
    reference = Tokenizer.from_buffer(content)
    reference.encode_special_tokens = True
    codec, cache = byte_bpe.ByteBpe(content, byte_bpe.SPLIT_PATTERN), byte_bpe.word_cache(content)
    for text in TEXTS:
        ids = codec.encode(text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert cache.encode(text) == ids.tobytes()
        assert codec.decode(ids.tobytes()) == text.encode()


def test_segments_join_to_the_text_and_keep_its_ids(tokenizer_dir):
    codec = byte_bpe.ByteBpe((tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes(), byte_bpe.SPLIT_PATTERN)
    text = "it's  a\n\n test of 3 lines,  \t isn't it? " * 50
    parts = list(byte_bpe.segments(text, 7))
    assert "".join(parts) == text and len(parts) > 50
    assert [i for p in parts for i in codec.encoding.encode_ordinary(p)] == codec.encode(text).tolist()


def test_a_very_long_run_of_spaces_round_trips(tokenizer_dir):
    codec = byte_bpe.ByteBpe((tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes(), byte_bpe.SPLIT_PATTERN)
    text = "a" + " " * 1_000_000 + "b"
    assert codec.decode(codec.encode(text).tobytes()) == text.encode()


def _packed(docs, tokenizer_dir, capacity):
    pieces = packing.token_pieces(F.col("text"), (tokenizer_dir / "byte_bpe_50k.json").read_bytes(), 0, capacity)
    return packing.pack(docs.select("doc_id", "sequence_id", F.inline(pieces)), capacity)


def test_sequences_are_gapless_and_as_few_as_can_be(docs, tokenizer_dir):
    out = _packed(docs, tokenizer_dir, 64).toPandas()
    assert set(out["doc_id"].dropna()) == set(range(1, 9))
    for _, rows in out.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 64
    assert out["sequence_id"].nunique() == -(-out["length"].sum() // 64)
    assert _packed(docs.where("false"), tokenizer_dir, 64).count() == 0


def test_the_fullest_combination_is_found():
    assert packing.fullest_combination({6: 1, 5: 1, 4: 2, 3: 1}, 14) == {6: 1, 4: 2}
    assert packing.fullest_combination({10: 3}, 12) == {10: 1}


def test_documents_that_span_blocks_are_counted_whole(spark, tmp_path):
    rng, want = np.random.default_rng(3), []
    for name, size in (("empty", 0), ("one", 1), ("long", 3_000)):
        ids = rng.integers(0, 60, size).astype("<u2")
        ids.tofile(tmp_path / f"{name}.bin")
        stops = [*np.flatnonzero(ids == 9), size]
        starts = [0, *(s + 1 for s in stops[:-1])]
        want += [(name, a, b - a) for a, b in zip(starts, stops) if b > a or b < size]
    found = separator_scan.document_lengths(separator_scan.token_files(spark, str(tmp_path)), 9, block_tokens=17)
    got = found.toPandas()
    assert sorted(zip(got["path"].str.extract(r"(\w+)\.bin")[0], got["start"], got["n_tokens"])) == sorted(want)
    assert (got.groupby("path")["number"].max() + 1 == got.groupby("path").size()).all()
    (tmp_path / "odd.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole number"):
        separator_scan.document_lengths(separator_scan.token_files(spark, str(tmp_path)), 9).collect()
