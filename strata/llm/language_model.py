"""Scores of documents under a word-pair language model of their own corpus.

The score of a document is a sum over its words and word pairs, so one table holds the counts
of each of them, and documents are joined to it by the hash of the word or pair.  Frequent
entries go to every task instead, which keeps hot keys out of the join.  A document brings its
own counts along, which are taken off before it is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import texts_of, written
from strata.llm.words import hash_words, mix, text_slices

# Stands before the first word of a text.
START = np.uint64(0)
TERMS = ["doc_id", "gram", "n", "base", "own_before", "own_word"]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for name, x in columns.items()})


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice of texts: how often they occur, and how often before another word."""
    for batch in batches:
        for _, offsets, data in text_slices(batch.column("text")):
            words, bounds = hash_words(offsets, data)
            ends = bounds[1:][np.diff(bounds) > 0] - 1
            followed = np.ones(len(words), np.int64)
            followed[ends] = 0
            found, at, n = np.unique(words, return_inverse=True, return_counts=True)
            before = np.bincount(at, weights=followed, minlength=len(found)).astype(np.int64)
            yield _batch(word=np.append(found, START), n=np.append(n, 0), n_before=np.append(before, len(ends)))


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each distinct hash of each row, in order of the rows, and its number there."""
    _, at, n = np.unique(mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
    order = np.argsort(at)
    return at[order], n[order]


def _word_rows(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word of a slice, and the row of each word."""
    before = np.append(START, words[:-1])
    before[bounds[:-1][np.diff(bounds) > 0]] = START
    return before, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before ^ (word << np.uint64(1) | word >> np.uint64(63))


def _part(grams: np.ndarray, parts: int) -> np.ndarray:
    # Without the lowest bit a hash is not negative as a long either.
    return (grams >> np.uint64(1)) % np.uint64(parts)


def _pair_column(before: str, word: str) -> Column:
    """The same hash as ``_pair``, of columns."""
    return F.col(before).bitwiseXOR(F.shiftleft(word, 1).bitwiseOR(F.shiftrightunsigned(word, 63)))


def _pairs(batches: Iterator[pa.RecordBatch], part: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of neighbouring words of every document, with their number, of one part of all hashes."""
    for batch in batches:
        for _, offsets, data in text_slices(batch.column("text")):
            words, bounds = hash_words(offsets, data)
            if len(words):
                before, rows = _word_rows(words, bounds)
                pairs = _pair(before, words)
                own = np.flatnonzero(_part(pairs, parts) == part)
                at, n = _distinct(pairs[own], rows[own])
                yield _batch(before=before[own[at]], word=words[own[at]], n=n)


def _own_counts(words: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often the word before each word of a slice stands before another one in its row, and how often the word does."""
    _, at, n = np.unique(mix(words ^ mix(rows.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    n = n[at]
    followed = n - (words == words[bounds[1:][rows] - 1])
    before = np.append(1, followed[:-1])
    before[bounds[:-1][np.diff(bounds) > 0]] = 1
    return before, n


def _terms(batches: Iterator[pa.RecordBatch], frequent: dict[str, np.ndarray], total: int, backoff: float, part: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Per document, one row of what its frequent words and pairs add, and one for each other word or pair.

    ``frequent`` has the table's rows of the frequent ones of this part of all hashes, by
    ``gram``.  The first kind of row has the number of words in this part, a hash that only
    spreads the row, and no own counts; ``base`` is its sum.  In the second kind it is the log
    of what one occurrence elsewhere gives a word alone.
    """
    grams = frequent["gram"]
    for batch in batches:
        ids = batch.column("doc_id")
        for first, offsets, data in text_slices(batch.column("text")):
            words, bounds = hash_words(offsets, data)
            size = len(bounds) - 1
            base = np.log(backoff / np.maximum(total - np.diff(bounds), 1))
            before, rows = _word_rows(words, bounds) if len(words) else (words, np.zeros(0, np.int64))
            own_before, own_word = _own_counts(words, bounds, rows) if len(words) else (rows, rows)
            both, rows = np.concatenate([words, _pair(before, words)]), np.concatenate([rows, rows])
            inside = np.flatnonzero(_part(both, parts) == part)
            n_words = np.bincount(rows[inside[inside < len(words)]], minlength=size)
            at, n = _distinct(both[inside], rows[inside])
            at = inside[at]
            order = np.argsort(rows[at], kind="stable")
            at, n = at[order], n[order]
            gram, row, own_before, own_word = both[at], rows[at], np.append(own_before, own_before)[at], np.append(own_word, own_word)[at]

            place = np.minimum(np.searchsorted(grams, gram), max(len(grams) - 1, 0))
            known = grams[place] == gram if len(grams) else np.zeros(len(gram), bool)
            seen, n_before, n_word = (frequent[x][place[known]] for x in ("seen", "n_before", "n_word"))
            left = n_word - own_word[known]
            adds = np.log(np.where(left > 0, left, backoff)) + base[row[known]]
            pair = n_before > 0
            adds[pair] = np.log((seen - n[known])[pair] / (n_before - own_before[known])[pair]) - adds[pair]
            sums = np.bincount(row[known], weights=n[known] * adds, minlength=size).astype(np.float64)

            own = ids.slice(first, size)
            spread = mix(both[:1].sum() + np.arange(size, dtype=np.uint64)).view(np.int64)
            none = pa.nulls(size, pa.int64())
            yield pa.RecordBatch.from_arrays([own, pa.array(spread), pa.array(n_words), pa.array(sums), none, none], TERMS)
            row, *rest = (x[~known] for x in (row, gram.view(np.int64), n, base[row], own_before, own_word))
            yield pa.RecordBatch.from_arrays([own.take(pa.array(row)), *map(pa.array, rest)], TERMS)


def language_model_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", backoff: float = 0.4, share: float = 2e-6, parts: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``score``, its mean log score per word.

    Stupid backoff, with counts of the whole corpus less those of the text that is scored: a
    word scores how often it follows the word before it; where no other text has the pair, it
    scores ``backoff`` times the word's share of all words, and a word that no other text has
    counts as ``backoff`` of an occurrence there.  The first word follows a start mark.  Copies
    of a text are other texts and vouch for it, so duplicates should go first.  Documents
    without words have a NULL score.  Rows that repeat an id are texts of their own, and the
    score is the mean over the words of all.

    Words and pairs that make up more than ``share`` of all words are held by every task: at
    most ``1 / share`` words and as many pairs, of 32 bytes each, however large the corpus.  All words and pairs are dealt to ``parts`` parts
    by hash, one after the other: more parts read the texts more often and need less disk space.
    """
    texts = texts_of(docs, id_col, text_col)
    words = texts.select("text").mapInArrow(_words, "word long, n long, n_before long")
    words = written(words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before")), "words")
    total = words.agg(F.sum("n")).first()[0] or 0

    sums = None
    for part in range(parts):
        pairs = texts.select("text").mapInArrow(partial(_pairs, part=part, parts=parts), "before long, word long, n long").groupBy("before", "word")
        # Less the text's own count nothing is left of a pair that one text alone has: it needs no row to count as 0.
        pairs = pairs.agg(F.sum("n").alias("seen"), F.count("*").alias("places")).filter("places > 1")
        pairs = pairs.join(words.select(F.col("word").alias("before"), "n_before"), "before").join(words.select("word", F.col("n").alias("n_word")), "word")
        pairs = pairs.select(_pair_column("before", "word").alias("gram"), "seen", "n_before", "n_word")
        alone = words.filter(f"n > 0 AND shiftrightunsigned(word, 1) % {parts} = {part}").select("word", "n", F.lit(0).cast("long"), "n")
        table = written(pairs.union(alone), "grams")

        frequent = table.filter(F.col("seen") > share * total).toArrow()
        frequent = {name: frequent[name].to_numpy() for name in frequent.column_names}
        frequent["gram"] = frequent["gram"].view(np.uint64)
        order = np.argsort(frequent["gram"])
        frequent = {name: x[order] for name, x in frequent.items()}
        terms = partial(_terms, frequent=frequent, total=total, backoff=backoff, part=part, parts=parts)
        terms = texts.mapInArrow(terms, "doc_id long, gram long, n long, base double, own_before long, own_word long")
        terms = terms.join(table.filter(F.col("seen") <= share * total), "gram", "left")
        left = F.col("n_word") - F.col("own_word")
        word = F.ln(F.when(left > 0, left).otherwise(backoff)) + F.col("base")
        pair = F.ln((F.col("seen") - F.col("n")) / (F.col("n_before") - F.col("own_before")))
        # A pair that others have too replaces what its word adds alone.
        adds = F.when(F.col("n_before") > 0, pair - word).when(F.col("n_before") == 0, word).otherwise(0.0)
        whole = F.col("own_word").isNull()
        own = terms.groupBy("doc_id").agg(
            F.sum(F.when(whole, F.col("n")).otherwise(0)).alias("n_words"),
            F.sum(F.when(whole, F.col("base")).otherwise(F.col("n") * adds)).alias("sum"),
        )
        own = written(own, "sums")
        sums = own if sums is None else sums.union(own)
    sums = sums.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("sum").alias("sum"))
    score = F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_words")).alias("score")
    return texts.select("doc_id").join(sums, "doc_id", "left").select("doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), score)
