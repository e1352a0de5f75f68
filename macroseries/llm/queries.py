"""The operators of this package applied to whole tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``. Paths of vocabulary files default to the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm import (bpe_automaton, byte_bpe, html_text, language_id, language_model, merkle, neighbours,
                             packing, quality_rules, simhash, token_alignment)
from macroseries.session import materialise
from macroseries.sources.tables import table_path


def _table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(directory, name))


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, read on the driver and sent with the tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def fold(folds: int) -> Column:
    """Fold of a document: crc32 of its id, written as text, modulo ``folds``.

    A null id counts as 0.
    """
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id"), F.lit(0)).cast("string")), F.lit(folds))


def languages(spark: SparkSession, directory: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = _table(spark, directory, "documents").withColumn("held_out", fold(5) == 0)
    labelled = docs.where(~F.col("held_out") & F.col("text").isNotNull() & F.col("lang").isNotNull())
    if labelled.isEmpty():
        return docs.select("doc_id", "held_out", F.lit(language_id.UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = language_id.train(labelled)
    return (docs.withColumn("found", language_id.predict(F.col("text"), model))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def packed_sequences(spark: SparkSession, directory: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place of every piece of every document in sequences of ``capacity`` tokens."""
    pieces = packing.token_pieces(F.col("text"), vocabulary("byte_bpe_50k.json"), end_id, capacity)
    docs = _table(spark, directory, "documents")
    return packing.pack(docs.select("doc_id", F.inline(pieces)), capacity)


def nearest_vectors(spark: SparkSession, directory: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of every twentieth vector."""
    vectors = _table(spark, directory, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k).withColumnRenamed("id", "vec_id")


def quality(spark: SparkSession, directory: str) -> DataFrame:
    """Measures and verdict for every document; documents labelled good are the target."""
    docs = _table(spark, directory, "documents")
    trusted = _table(spark, directory, "labels").where("quality = 1")
    judged = quality_rules.judge(docs, quality_rules.ngram_log_ratios(docs, trusted))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def text_likelihood(spark: SparkSession, directory: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out of training."""
    docs = _table(spark, directory, "documents").select("doc_id", "text", (fold(7) == 2).alias("held_out"))
    learn = docs.withColumn("training", ~F.col("held_out"))
    model = language_model.train(learn, "training")
    return language_model.score(docs, model).withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))


def near_duplicates(spark: SparkSession, directory: str) -> DataFrame:
    """Fingerprint over three-word shingles of every document, and its group at two bits or less."""
    classes = simhash.near_duplicates(_table(spark, directory, "documents"), shingle_words=3, distance=2)
    return classes.select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, directory: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoded = _table(spark, directory, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id", byte_bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, directory, "pages")
    text = html_text.extract(F.col("html"), html_text.train(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def automaton_round_trip(spark: SparkSession, directory: str) -> DataFrame:
    """Digests of every document's token ids by the automaton, and of the text they decode to."""
    vocabulary_file = vocabulary("byte_bpe_50k.json")
    encoded = _table(spark, directory, "documents").select(
        "doc_id", bpe_automaton.encode(F.col("text"), vocabulary_file).alias("ids"))
    return encoded.select("doc_id", "ids", bpe_automaton.decode(F.col("ids"), vocabulary_file).alias("decoded")).select(
        "doc_id", byte_bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def dataset_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Merkle proof of every document, checked for a copy in which a fifth of them were altered.

    An altered text has its capital letters A to Z in lower case.
    """
    docs = _table(spark, directory, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaf = lambda text: merkle.row_digest(*map(F.col, docs.columns[:-1]), text)
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"),
                         F.when(fold(5) == 0, leaf(lower)).alias("altered"))
    found = merkle.manifest(materialise(leaves, "leaves"), "source", "doc_id", "leaf")
    folded = merkle.fold(F.coalesce("altered", "leaf"), F.col("proof"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, directory: str) -> DataFrame:
    """Every document's groups of tokens that two vocabularies end together, and how common their links are."""
    found = token_alignment.align(F.col("text"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    aligned = materialise(
        _table(spark, directory, "documents").select("doc_id", found.alias("found"))
        .select("doc_id", "found.n_a", "found.n_b", F.size("found.links").cast("long").alias("n_links"),
                F.when(F.col("found.n_a") > 0, F.sha2("found.groups", 256)).otherwise("").alias("groups_sha256"),
                "found.links", F.monotonically_increasing_id().alias("row")), "aligned")
    weighed = token_alignment.weigh(aligned, token_alignment.count_links(aligned), row="row")
    return weighed.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
                          "count_sum", "groups_sha256")
