"""Preparation of a document corpus for training, in stages.

``run`` takes the ``documents`` table of a folder through the stages in order:

1. drop texts in no language that the corpus is labelled with;
2. keep one document of each group of near copies;
3. blank out passwords and keys;
4. repeat documents so that sources have their target weights;
5. turn texts into SentencePiece ids, the training input.

Each stage is a function of (session, documents, folder) and works on all that
the one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm import (language_id, ngram_join, secret_scan, sentencepiece_codec,
                           source_mixing)
from tagstream.llm.queries import piece_model
from tagstream.plans.common import written
from tagstream.session import ship_package
from tagstream.sources.tables import table_path

#: Texts whose cosine with every language is lower are in none of them.
#: Prose lies above 0.5; texts of a few letters may fall below.
LEAST_LANGUAGE_SCORE = 0.1


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in a language of the corpus, and note which.

    Null texts and texts without letters go.  If no document is labelled, no
    language is known and all go."""
    found = language_id.identify(docs, language_id.learn(docs))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN)
                       & (F.col("score") >= LEAST_LANGUAGE_SCORE)
                       ).select(*[F.col("lang_pred").alias(c) if c == "lang"
                                  else F.col(f"document.`{c}`").alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = ngram_join.group_similar(spark, docs)
    copies = groups.where("id <> group").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; the documents stay."""
    clean = secret_scan.without_secrets(spark, docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until sources have their target weights."""
    return source_mixing.mix(spark, docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    coded = sentencepiece_codec.encode(spark, docs, piece_model(), keep=["doc_id", "lang", "source"])
    return coded.select("document.*", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("language identification", known_languages),
    ("near copies", one_of_each_group),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("piece ids", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written before the next."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
