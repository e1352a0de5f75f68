"""A corpus from raw documents to packed training sequences.

Each stage takes ``(spark, docs, directory)``, works on all documents that the
stage before it kept, and returns a DataFrame. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm import language_id, packing, quality_rules, secret_scan, simhash
from macroseries.llm.queries import vocabulary
from macroseries.llm.shared import fresh_name
from macroseries.session import materialise
from macroseries.sources.tables import table_path

# A document stays if its likeliest language is at least this probable.
MIN_LANGUAGE_SCORE = 0.5
SEQUENCE_TOKENS = 2048


def keep_good_text(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    trusted = spark.read.parquet(table_path(directory, "labels")).where("quality = 1")
    # The other columns wait in a struct, where the names of measures cannot meet theirs.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("others"))
    judged = quality_rules.judge(packed, quality_rules.ngram_log_ratios(docs, trusted))
    return judged.where("kept").select(*[F.col("others")[c].alias(c) if c in others else c for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Drop documents in no recognised language, and fill in missing language labels.

    Without any labelled document there is nothing to recognise, and all stay.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    if labelled.isEmpty():
        return docs
    model = language_id.with_limits(labelled, language_id.train(labelled))
    name = fresh_name(docs, "found")
    found = language_id.predict(F.col("text"), model)
    return (docs.select("*", F.inline(F.array(F.struct(found.alias(name)))))
            .where((F.col(name)["lang"] != language_id.UNKNOWN) & (F.col(name)["score"] >= MIN_LANGUAGE_SCORE))
            .withColumn("lang", F.coalesce(F.col("lang"), F.col(name)["lang"])).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.deduplicate(docs, shingle_words=3, distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    forest = secret_scan.train(spark, secret_scan.weak_labels(docs))
    name = fresh_name(docs, "found")
    clean = secret_scan.redact(F.col("text"), F.col(name))
    return (docs.withColumn(name, secret_scan.findings(F.col("text"), forest))
            .withColumn("text", clean).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    pieces = packing.token_pieces(F.col("text"), vocabulary("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    return packing.pack(docs.select("doc_id", F.inline(pieces)), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_text),
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, directory: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next."""
    docs = spark.read.parquet(table_path(directory, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, directory), name.replace(" ", "-"))
    return docs
