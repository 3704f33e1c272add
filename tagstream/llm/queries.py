"""The operators of this package applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents``,
``embeddings`` and ``pages`` as Parquet, and returns one table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm import (embedding_links, fill_in_middle, language_id, ngram_join, passage_links,
                           personal_data, secret_scan, sentencepiece_codec, sequence_packing,
                           source_mixing, top_k_search, warc_archive)
from tagstream.session import new_work_dir, ship_package
from tagstream.sources.tables import table_path


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(table_dir, name))


def piece_model() -> str:
    """The SentencePiece model, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def word_tokenizer() -> str:
    """The lower-case word tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas; empty for null."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.coalesce(F.array_join(F.transform(spans, one), ","), F.lit(""))


def _count(spans: Column, kind: str) -> Column:
    held = F.size(F.filter(spans, lambda s: s["kind"] == kind))
    return F.when(spans.isNull(), 0).otherwise(held).cast("long").alias(f"n_{kind}")


def document_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    docs = _table(spark, table_dir, "documents")
    coded = sentencepiece_codec.encode(spark, docs, piece_model(), keep=["doc_id"], round_trip=True)
    return coded.select("document.doc_id", F.greatest(F.size("pieces"), F.lit(0)).alias("n_pieces"),
                        "pieces", "decoded")


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words a mix by source weight takes from each document."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "source", "text")
    mixed = source_mixing.repetitions(spark, docs)
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Passwords, access keys and hexadecimal keys in every document."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(spark, docs)
    return found.select("file.doc_id", *[_count(F.col("spans"), r.kind) for r in secret_scan.RULES],
                        F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, table_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    languages = language_id.learn(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify(docs, languages, keep=["doc_id", "held_out"]).select(
        "document.*", "lang_pred", "score")


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85% or more."""
    docs = _table(spark, table_dir, "documents")
    return ngram_join.group_similar(spark, docs, width=4, threshold=0.85).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.col("group").alias("component_id"))


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    folder = new_work_dir(spark, "archives")
    index = warc_archive.write_archives(spark, _table(spark, table_dir, "pages"), folder)
    return warc_archive.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links, groups and which to keep."""
    links = embedding_links.link_vectors(spark, _table(spark, table_dir, "embeddings"))
    return links.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k_search.top_k(spark, _table(spark, table_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_identifiers(spark: SparkSession, table_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = _table(spark, table_dir, "documents")
    found = personal_data.find_personal_data(spark, docs, keep=["doc_id"])
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])
    named = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("nr"), s["end"].alias("end")))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["nr"]).alias("kind")))
    base, every = named(F.col("by_form")), named(F.concat("by_form", "by_context"))
    return found.select("document.doc_id", *[_count(base, k) for k in personal_data.KINDS],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(every).alias("spans"))


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    found = passage_links.repeated_passages(spark, _table(spark, table_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("start").alias("start_word"),
                        F.col("end").alias("end_word"), F.col("first_id").alias("first_doc_id"))


def gap_filling_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document cut for gap filling, with digests of the result and of the
    text that it gives back."""
    docs = _table(spark, table_dir, "documents")
    cut = fill_in_middle.fill_in_middle(docs, keep=["doc_id"])
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select("document.doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"),
                      F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(back, 256).alias("restored_sha256"))


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 4,096."""
    pieces = sequence_packing.pack(spark, _table(spark, table_dir, "documents"), word_tokenizer())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         F.col("document_tokens").alias("doc_tokens"), "sequence_id", "offset")
