"""Exact deduplication by keyed streaming state that never expires."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.tables import texts_of, written
from strata.session import new_job_root
from strata.sources.files import names, put_in_place

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def without_space(text: Column) -> Column:
    """The text without its ASCII white space."""
    return F.translate(text, " \t\n\x0b\f\r", "")


def _kept_for(df: DataFrame, state: str, kind: str, call: str) -> str:
    """Store rows of a call below the state, all or none, unless an earlier try did; returns the folder."""
    folder = f"{state}/{kind}/call={call}"
    draft = f"{state}/drafts/{uuid.uuid4().hex}"
    df.write.parquet(draft)
    put_in_place(df.sparkSession, draft, folder)
    return folder


def _state_of(digests: DataFrame, state: str, call: str) -> DataFrame:
    """Feed the digests of a call to the keyed state kept below ``state``; returns their groups.

    The state is a streaming aggregation without a watermark in RocksDB, on the executors'
    disks and in the shared checkpoint folder.  Per digest it holds the document that stays, the
    call whose texts hold its content, and the number of documents.  Only digests of this call
    come back, since the stream gives out what it changed.
    """
    spark = digests.sparkSession
    _kept_for(digests, state, "digests", call)
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Space for the store's logs is taken as it is needed, since most partitions are small.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # A store gives its native memory back with its task, since no later batch of the call needs it.
    session.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    arrivals = session.readStream.schema(T.StructType(list(digests.schema.fields)).add("call", "string")).parquet(f"{state}/digests")
    best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("first"), F.col("call").alias("at"))).alias("best")
    updates = f"{state}/updates/call={call}"
    query = (
        arrivals.groupBy("digest")
        .agg(best, F.count("*").alias("n"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{updates}/batch={number}"))
        .start()
    )
    query.awaitTermination()
    if not names(spark, updates):
        raise ValueError(f"call {call!r} left no groups below {state}; it has no documents")
    schema = "digest binary, best struct<n_points: bigint, first: bigint, at: string>, n bigint, batch int"
    # A digest's best document and count only grow, so the highest values are its latest.
    latest = spark.read.schema(schema).parquet(updates).groupBy("digest").agg(F.max("best").alias("best"), F.max("n").alias("group_size"))
    return latest.select("digest", (-F.col("best.first")).alias("keep_id"), F.col("best.at").alias("content_at"), "group_size")


def _check_earlier(texts: DataFrame, found: DataFrame, state: str, call: str) -> None:
    """Compare texts with those of earlier calls under their digests, then keep one per new digest."""
    one = found.groupBy("digest").agg(F.min(F.struct("doc_id", "n_points")).getField("doc_id").alias("doc_id"), F.first("content_at").alias("content_at"))
    bodies = texts.hint("merge").join(one, "doc_id").select("digest", "content_at", without_space(F.col("text")).alias("body"))
    spark = texts.sparkSession
    if names(spark, f"{state}/texts"):
        stored = spark.read.schema("digest binary, body string, call string").parquet(f"{state}/texts").filter(F.col("call") != call)
        clash = bodies.join(stored.withColumnRenamed("body", "earlier"), "digest").filter("body <> earlier")
        if not clash.isEmpty():
            raise ValueError("a text differs from one of an earlier call that has the same digest")
        bodies = bodies.join(stored.select("digest"), "digest", "left_anti")
    _kept_for(bodies.select("digest", "body"), state, "texts", call)


def exact_duplicates(
    docs: DataFrame, state: str | None = None, call: str | None = None, id_col: str = "doc_id", text_col: str = "text", digest: Column | None = None
) -> DataFrame:
    """One row per document with the equal document that stays.

    Texts are equal when they are identical without ASCII white space; NULL counts as empty.
    The longest original text stays (in code points), of those the smallest id.  Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256 of the text
    without white space unless another expression over ``text`` is given).

    ``state`` is a folder that outlives the call: documents of later calls are compared with
    all earlier ones, and the counts go on.  It also keeps one text per digest, found by the
    content locator in the state.  ``call`` names the delivery; repeating one, say after a
    failure, counts its documents once and gives the same groups.  Every digest met more than
    once is checked on the full texts, earlier ones included: texts of a call that differ under
    one digest are grouped by themselves, one that differs from an earlier call's is an error.
    Rows with equal ids are documents of their own; an empty table gives no rows.
    """
    texts = texts_of(docs, id_col, text_col)
    if digest is None:
        digest = F.unhex(F.sha2(without_space(F.col("text")), 256))
    digests = written(texts.select("doc_id", digest.cast("binary").alias("digest"), F.length("text").cast("long").alias("n_points")), "digests")
    columns = ["doc_id", "keep_id", "group_size", "digest"]
    if digests.isEmpty():
        return digests.selectExpr("doc_id", "doc_id AS keep_id", "0L AS group_size", "true AS kept", "digest")
    call = call or uuid.uuid4().hex
    groups = written(_state_of(digests, state or new_job_root(docs.sparkSession, "seen"), call), "groups")
    found = digests.join(groups, "digest")

    repeated = found.filter("group_size > 1").select("doc_id", "digest")
    # Repeated documents grow with the corpus, so they are merged, never broadcast.
    bodies = texts.hint("merge").join(repeated, "doc_id").select("doc_id", "digest", without_space(F.col("text")).alias("body"), F.length("text").alias("n_points"))
    differ = bodies.groupBy("digest").agg(F.min("body").alias("low"), F.max("body").alias("high")).filter("low <> high").select("digest")
    differ = written(differ, "collisions")
    if state is not None:
        _check_earlier(texts, found, state, call)
    if not differ.isEmpty():
        clashing = written(bodies.join(differ, "digest"), "clashing")
        best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("first")))
        parted = clashing.groupBy("digest", "body").agg((-best.getField("first")).alias("keep_id"), F.count("*").alias("group_size"))
        found = found.join(differ, "digest", "left_anti").select(columns).union(clashing.join(parted, ["digest", "body"]).select(columns))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")
