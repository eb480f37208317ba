"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_duplicates import exact_duplicates
from strata.llm.language_model import language_model_scores
from strata.llm.licenses import license_notices
from strata.llm.manifest import folded, merkle_manifest, proof_text, row_digest
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicates
from strata.llm.near_vectors import near_vectors
from strata.llm.ordered_packing import pack_in_order
from strata.llm.packing import pack
from strata.llm.quality import fit_quality
from strata.llm.repeated_lines import without_repeated_lines
from strata.llm.tokens import token_counts, token_pieces
from strata.llm.whitening import whitened


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85 % similarity."""
    return near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    pieces = token_pieces(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048 tokens."""
    counts = token_counts(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from every document."""
    mixed = mix_sources(table(spark, data_dir, "documents"), weights=[5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, of those equal without white space."""
    return exact_duplicates(table(spark, data_dir, "documents")).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.9."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, to measure the classifier on."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a classifier that has not seen the held-out labels."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(docs, table(spark, data_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def licenses_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose notice a document holds, one row per document and licence."""
    return license_notices(table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-sentence passages that stand earlier in the corpus."""
    return without_repeated_lines(table(spark, data_dir, "documents"))


def corpus_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log score of every document under a language model of all documents."""
    return language_model_scores(table(spark, data_dir, "documents"))


def sequences_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens that keep the documents' order."""
    laid = pack_in_order(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return laid.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each."""
    rows = whitened(table(spark, data_dir, "embeddings"), shift=1_000_000)
    parts = rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "part"))
    return parts.select("vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, tried on texts of which a third lost their capitals."""
    docs = table(spark, data_dir, "documents")

    def leaf(text: Column) -> Column:
        return row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf(lowered))
    proofs = merkle_manifest(docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), tampered.alias("tampered")))
    found = proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"),
        folded(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
