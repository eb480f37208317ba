"""From raw documents to packed training sequences.

Low-quality documents go first, then exact and near copies; what is left is mixed to source
weights and packed.  Every stage takes the documents that its predecessor kept, and its result
is written before the next one starts, so a lost executor costs a part of one stage only.
Rows with a NULL or repeated id are documents of their own; a NULL text is an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.llm.exact_duplicates import exact_duplicates
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack
from strata.llm.quality import fit_quality
from strata.llm.queries import held_out, table, vocabulary
from strata.llm.tables import written
from strata.llm.tokens import token_pieces


ROW = "row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own, since ids may be missing or repeated.

    It comes from a row's place in its file, so every later read gives it again and the texts
    are not copied.  The driver handles one short entry per file."""
    try:
        paths = docs.select(F.col("_metadata.file_path").alias("path")).distinct().collect()
    except AnalysisException:
        # Rows that do not come straight from files are written first.
        return _numbered(written(docs, "numbered"))
    files = docs.sparkSession.createDataFrame([(r["path"], n << 40) for n, r in enumerate(sorted(paths))], "path string, first long")
    placed = docs.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("at"))
    return placed.join(F.broadcast(files), "path").select(*docs.columns, (F.col("first") + F.col("at")).alias(ROW))


def _kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that stay of their groups, where the number of a row is its id."""
    kept = groups.filter("kept").select(F.col("doc_id").alias(ROW))
    return docs.hint("merge").join(kept, ROW, "left_semi").drop(ROW)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the quality labels takes for good ones."""
    model = fit_quality(docs, table(spark, sf_dir, "labels").filter(~held_out()))
    return docs.filter(model.score(F.coalesce("text", F.lit(""))) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that is equal but for white space."""
    docs = _numbered(docs)
    return _kept(docs, exact_duplicates(docs, id_col=ROW))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: five-word shingles, 80 % similarity."""
    docs = _numbered(docs)
    return _kept(docs, near_duplicates(docs, id_col=ROW))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as a mix with source weights 5, 2, 1 takes it."""
    docs = _numbered(docs)
    copies = mix_sources(docs, weights=[5, 2, 1], id_col=ROW, key_col="doc_id").filter("copies > 0")
    copies = copies.select(F.col("doc_id").alias(ROW), F.sequence(F.lit(1).cast("long"), "copies").alias("times"))
    return docs.hint("merge").join(copies, ROW).withColumn("time", F.explode("times")).drop(ROW, "times", "time")


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 1024 tokens."""
    return pack(token_pieces(docs, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", good_documents),
    ("exact deduplication", distinct_documents),
    ("near deduplication", dissimilar_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
