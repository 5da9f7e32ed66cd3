"""One function per corpus query, each taking ``(spark, source_dir)``.

``source_dir`` is the folder that holds the tables as ``<name>.parquet``.
Every query reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_pairs as BP
from . import embedding_dedup as ED
from . import fingerprint as FP
from . import license_scan as LS
from . import minhash_dedup as MH
from . import packing as PK
from . import passage_dedup as PD
from . import piece_sampling as PS
from . import quality as QU
from . import suffix_dedup as SD
from . import token_alignment as TA
from . import url_filter as UF
from .storage import stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, from exact phrases and from notices with small errors."""
    return LS.scan_licenses(_table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return PK.pack_documents(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"), 2048)


def sampled_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document in subword pieces with a tenth of the merges left out, and the checksum of the text decoded from them."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = PS.encode_documents(_table(spark, source_dir, "documents"), model, dropout=0.1, seed=1)
    return PS.decode_documents(encoded, model).select("doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2("text", 256).alias("decoded_sha256"))


def byte_pair_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many byte-level ids every document has, with checksums of the ids and of the text decoded from them."""
    docs, model = _table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json")
    encoded = BP.encode_documents(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), model)
    return BP.decode_documents(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their pairs are over all documents."""
    aligned = TA.align_documents(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", checksum).drop("groups"))
    return TA.score_links(aligned, TA.pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality from 0 to 1, learnt from two thirds of the labels; ``held_out`` marks the other third."""
    docs = _table(spark, source_dir, "documents")
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
    labels = _table(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = QU.score_quality(docs.select("doc_id", "text"), QU.learn_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to crawl each page's address, by rule or by a classifier taught by what the pages hold."""
    pages = _table(spark, source_dir, "pages")
    return UF.judge_urls(pages, UF.labelled_by_content(pages))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return FP.fingerprint_documents(_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose runs of five words are at least 0.8 alike."""
    return MH.near_duplicates(_table(spark, source_dir, "documents"), 0.8)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least 0.93."""
    return ED.near_duplicate_vectors(_table(spark, source_dir, "embeddings"), 0.93)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its passages of 50 words or more that near-repeat an earlier document, and the checksum of what is left."""
    cleaned = PD.without_repeated_passages(_table(spark, source_dir, "documents").select("doc_id", "text"), 50)
    return cleaned.select("doc_id", "passages", F.array_sort(F.array_distinct("passages.source")).alias("sources"), F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document also stands earlier in the corpus, in strings of 100 bytes, and the checksum of the rest."""
    cleaned = SD.without_repeated_strings(_table(spark, source_dir, "documents"), 100)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
