"""Corpus operators against brute force and exact round trips over small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.exact_duplicates import exact_duplicates
from strata.llm.language_model import language_model_scores
from strata.llm.licenses import license_notices
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicates
from strata.llm.near_vectors import near_vectors
from strata.llm.packing import pack, packing_plan
from strata.llm.quality import fit_quality
from strata.llm.repeated_lines import units, without_repeated_lines
from strata.llm.tokens import encoder, token_counts, token_pieces
from strata.llm.words import text_slices

NOTICE = "license string, text string, telling string"
SCHEMA = "doc_id long, text string, source string, piece int, n long"
WORDS = [f"w{i}" for i in range(300)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    """Made-up texts: near and exact copies, odd white space, empty, NULL and long ones."""
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=120)) for _ in range(6)]
    found = [None, "", " \t\n", "one", "One", "two words", base[0], base[0].upper(), base[0] + "\n", base[0].replace(" ", "  ")]
    for text in base:
        for _ in range(6):
            words = text.split(" ")
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            found.append(" ".join(words))
    found.append("é, naïve words!! " * 3000)
    found.append("x" * 40_000)
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7, 7) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


def groups(n, linked):
    """Smallest member of each connected group, by brute force."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def words_of(text):
    return [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in text or "").lower().split(" ") if w]


def shingle_set(text, width):
    words = words_of(text)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("block", [1000, 5])
def test_near_duplicates_match_brute_force(docs, block):
    sets = [shingle_set(t, 3) for t in texts()]
    near = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = {r["doc_id"]: r for r in near_duplicates(docs, width=3, percent=85, block=block).collect()}
    assert [found[i]["component_id"] for i in range(len(sets))] == groups(len(sets), near)
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_match_brute_force_even_when_digests_clash(docs):
    bare = ["".join(words for words in (t or "").translate({ord(c): None for c in " \t\n\x0b\f\r"})) for t in texts()]
    best = {}
    for i, t in enumerate(texts()):
        best.setdefault(bare[i], []).append((-len(t or ""), i))
    for digest in (None, F.lit("same")):
        found = {r["doc_id"]: r for r in exact_duplicates(docs, digest=digest).collect()}
        assert [found[i]["keep_id"] for i in range(len(bare))] == [min(best[b])[1] for b in bare]
        assert [found[i]["group_size"] for i in range(len(bare))] == [len(best[b]) for b in bare]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_remember_earlier_calls(spark, docs, tmp_path):
    state = str(tmp_path / "state")
    exact_duplicates(docs.filter("doc_id = 3"), state=state).collect()
    later = spark.createDataFrame([(90, "o n e"), (91, "new")], "doc_id long, text string")
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_duplicates(later, state=state).collect()}
    assert found == {90: (90, 2), 91: (91, 1)}
    for _ in range(2):
        again = spark.createDataFrame([(92, "one"), (93, "ne w")], "doc_id long, text string")
        found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_duplicates(again, state=state, call="june").collect()}
        assert found == {92: (90, 3), 93: (93, 2)}
    same = F.lit("same")
    exact_duplicates(later, state=str(tmp_path / "other"), digest=same).collect()
    with pytest.raises(ValueError):
        exact_duplicates(again.filter("doc_id = 92").selectExpr("doc_id", "'else' AS text"), state=str(tmp_path / "other"), digest=same)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_those_of_one_call(docs, name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts()]
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts(docs, vocabulary(name), chunk=1000, overlap=4).collect()}
    assert [counts[i] for i in range(len(expected))] == [len(x) for x in expected]
    pieces = token_pieces(docs, vocabulary(name), most=50).orderBy("doc_id", "piece").collect()
    for i, ids in enumerate(expected):
        own = [np.frombuffer(r["ids"], "<u4").tolist() for r in pieces if r["doc_id"] == i]
        assert sum(own, []) == [*ids, 2] and all(len(x) == 50 for x in own[1:])


def test_parts_of_odd_texts_encode_like_the_whole():
    rng = random.Random(3)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        parts = encoder(vocabulary(name), "count")
        for _ in range(3000):
            text = "".join(rng.choice("ab ,.'!\n\t<|>é́²3\x1c​$\0") for _ in range(rng.randint(0, 25)))
            assert sum(parts.encode(text)) == len(parts.tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_packing_places_every_piece_without_gaps(spark):
    rng = random.Random(1)
    lengths = [rng.choice([1, 7, 30, 33, 34, 50, 51, 66, 99, 100]) for _ in range(500)]
    frame = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)] + [(-1, None), (-2, 0)], "id long, length long")
    packed = [r for r in pack(frame, 100).collect() if r["length"]]
    assert Counter(r["id"] for r in packed) == Counter(range(500))
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 100 and len(ends) <= 1.1 * sum(lengths) / 100 + 1
    assert pack(frame.limit(0), 100).count() == 0
    with pytest.raises(ValueError):
        pack(frame, 50)


def test_large_pieces_are_paired_as_often_as_possible():
    runs = packing_plan({60: 2, 40: 1, 50: 1, 34: 1}, 100)
    assert max(r.sequence for r in runs) + 1 == 3


def test_mix_meets_its_targets(spark):
    rows = [(i, "a b c", s) for i, s in enumerate(["x"] * 300 + ["y"] * 300 + [None] * 300 + ["z"] * 20)] + [(999, None, "x")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1]).collect()
    taken, targets = Counter(), {}
    for r in found:
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
        assert r["copies"] <= 3
    # z stops at three times its 60 words; x, y and NULL share the rest by 5, 2 and 5.
    assert targets["z"] == 180 and abs(targets["x"] / targets["y"] - 2.5) < 1e-9 and abs(sum(targets.values()) - 2760) < 1e-6
    assert all(abs(taken[s] - t) <= 3 for s, t in targets.items())
    # The exact budget takes a part of the document at the cut, and no more than three times any.
    exact = Counter()
    for r in found:
        exact[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert all(abs(exact[s] - t) <= 0.5 for s, t in targets.items())


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = np.concatenate([centres + rng.normal(size=(40, 16)) * s for s in (0, 0, 0.1, 0.2, 0.3)])
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0], (rows[0] * 2).tolist()]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist() + odd)], "vec_id long, embedding array<double>")
    units = np.vstack([rows, np.zeros((6, 16)), rows[:1]])
    units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-9)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    for leaf in (1000, 30):
        found = {r["vec_id"]: r for r in near_vectors(frame, leaf=leaf).collect()}
        assert [found[i]["n_links"] for i in range(len(units))] == near.sum(axis=1).tolist()
        assert [found[i]["component_id"] for i in range(len(units))] == groups(len(units), np.argwhere(near))
    assert near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("shift", [0.0, 1.5])
def test_forest_finds_pairs_at_the_limit(spark, shift):
    """Off-centre vectors too: with a shift, two vectors have a mean cosine of about 0.7."""
    rng = np.random.default_rng(9)
    base = rng.normal(size=(3000, 32)) + shift
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    away = rng.normal(size=base.shape)
    away -= (away * base).sum(axis=1, keepdims=True) * base
    close = 0.901 * base + np.sqrt(1 - 0.901**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    short = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate([*base.tolist(), *close.tolist(), *short])], "vec_id long, embedding array<double>")
    units = np.vstack([base, close])
    near = units @ units.T >= 0.9
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(frame, leaf=100).collect()}
    assert [found[6000 + i] for i in range(3)] == [1, 1, 0]
    links = sum(found[i] for i in range(6000))
    assert 0.99 * (near.sum() - 6000) <= links <= near.sum() - 6000


def test_repeated_passages_leave_their_first_occurrence(spark):
    rows = [(1, "a\nb\n\nc\nd"), (2, "x\n a\nb\nc\ny"), (3, "a\nb"), (4, None), (5, "q\nq\nq\nq")]
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least=1).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("x\ny", 3), 3: ("a\nb", 0), 4: ("", 0), 5: ("q", 3)}


def test_repeated_passages_within_long_lines_go(spark):
    """Passages of one or two lines, without sentence ends too, and copies of short texts."""
    passage = "It rained all day.  Nobody went out! Was it cold?"
    long = " ".join(WORDS[:50])
    rows = [(1, f"First. {passage} Last."), (2, f" Other. {passage}\t\n\nEnd."), (3, f"{passage} New."), (4, f"{long} x"), (5, f"Begin.\n{long} y"),
            (6, "Short text."), (7, " Short text.\n"), (8, "雨。風！雪？ 终"), (9, "新。雨。風！雪？")]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least=1).collect()}
    assert found == {
        1: (rows[0][1], 1, 0), 2: (" Other.\n\nEnd.", 2, 0), 3: ("New.", 1, 0), 4: (rows[3][1], 1, 0), 5: (f"Begin.\n{WORDS[48]} {WORDS[49]} y", 2, 0),
        6: ("Short text.", 1, 0), 7: ("", 1, 1), 8: (rows[7][1], 1, 0), 9: ("新。", 1, 0),
    }


def test_units_are_sentences_of_at_most_16_words():
    """Against a regular expression, on made-up texts of words, stops and white space."""
    word = "[^ \t\x0b\f\r\n。！？]++"
    unit = re.compile(f"(?:{word}(?<![.!?])[ \t\x0b\f\r]++){{0,15}}(?:{word}[。！？]*+|[。！？]++)")
    rng = random.Random(3)
    texts = ["", " \n", "。", *("".join(rng.choices(["a", "é", "b.", "?", " ", " ", "  ", "\t", "\n", "。", "！", "　"], [9, 3, 1, 1, 9, 9, 2, 1, 1, 1, 1, 1], k=n)) for n in range(400))]
    for _, offsets, data in text_slices(pa.array(texts)):
        starts, ends, bounds = units(offsets, data)
        found = [[data[a:b].tobytes().decode() for a, b in zip(starts[i:j], ends[i:j])] for i, j in zip(bounds, bounds[1:])]
        assert found == [unit.findall(text) for text in texts]


def test_short_passages_stay(spark):
    rows = [(1, "1.\n2.\n3.\nFirst of all it rained."), (2, "1.\n2.\n3.\nThen it was dry."), (3, None), (4, "A. B. Smith went."), (5, "A. B. Smith went.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r["text"] for r in without_repeated_lines(docs).orderBy("doc_id").collect()] == [t or "" for _, t in rows]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_licence_notices_are_found_whole(spark):
    filler = " ".join(WORDS[:97])
    rows = [(1, f"{filler} Released under the MIT License. {filler}"), (2, filler), (3, None), (4, "MIT License"),
            (5, f"{filler} this work is licensed under the GNU General Public\nLicense, version 3. Licensed under CC BY-NC 4.0")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "MIT"), (5, "CC-BY-NC-4.0"), (5, "GPL-3.0")]


def test_short_licence_notices_are_found(spark):
    filler = " ".join(WORDS[:97])
    rows = [(1, f"{filler}\nAll rights reserved.\n{filler}"), (2, "All rights\nreserved"), (3, "All rights are reserved"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"], r["license"], r["held"]) for r in license_notices(docs).collect()) == [(1, "All-Rights-Reserved", 1), (2, "All-Rights-Reserved", 1)]
    assert [r["doc_id"] for r in license_notices(docs, spark.createDataFrame([("one word", "are", None), ("none", "...", None)], NOTICE)).collect()] == [3]
    assert license_notices(docs.limit(0)).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""


def test_licences_of_a_family_are_told_apart(spark):
    """Versions and relatives of a licence differ in one or two words only."""
    gpl = "it under the terms of the GNU {} License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    texts = [
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-2.0-or-later", "You can redistribute it and/or modify " + gpl.format("General Public", ";", 2)),
        ("GPL-3.0-or-later", "You can redistribute it and/or modify " + gpl.format("General Public", ",", 3)),
        ("LGPL-2.1-or-later", "You can redistribute it and/or modify " + gpl.format("Lesser General Public", ";", 2.1)),
        (None, "You can redistribute it and/or modify " + gpl.format("Affero General Public", ",", 3)),
        ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)"),
        (None, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ]
    docs = spark.createDataFrame([(i, f"{WORDS[i]} {t}") for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in license_notices(docs).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(texts) if name}


def test_whole_licence_texts_match_brute_force(spark):
    rng = random.Random(6)
    words, texts = MIT.split(), []
    for changes in (0, 2, 4, 6, 9, 14, 30):
        changed = list(words)
        for at in rng.sample(range(len(words)), changes):
            changed[at] = "changed"
        texts.append(" ".join([*rng.choices(WORDS, k=rng.randint(0, 400)), *changed, *rng.choices(WORDS, k=300)]))
    notices = spark.createDataFrame([("MIT", MIT, "without restriction, including without limitation")], NOTICE)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["held"] for r in license_notices(docs, notices).collect()}

    def runs(text):
        plain = re.findall(r"[^\W_]+", text.lower())
        return {tuple(plain[i : i + 5]) for i in range(len(plain) - 4)}

    shares = [len(runs(MIT) & runs(t)) / len(runs(MIT)) for t in texts]
    telling = [runs("without restriction including without limitation") <= runs(t) for t in texts]
    assert found == {i: pytest.approx(s) for i, (s, whole) in enumerate(zip(shares, telling)) if s >= 0.8 and whole} and 0 < len(found) < len(texts)


def test_language_model_scores_by_hand(spark):
    rows = [(1, "a b"), (2, "A b c"), (3, None)]
    found = {r["doc_id"]: r for r in language_model_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # The other text starts with a, and b follows a there; c is in neither of its two words.
    assert found[1]["score"] == pytest.approx(0) and found[2]["score"] == pytest.approx(np.log(0.4 * 0.4 / 2) / 3)
    assert found[3]["n_words"] == 0 and found[3]["score"] is None


@pytest.mark.parametrize("share", [0, 1])
def test_texts_do_not_vouch_for_themselves(spark, share):
    """Repeating a pair in one text gains nothing; every count of the others does."""
    rows = [(1, "x y " * 50), (2, "x y x z"), (3, "x z")]
    found = {r["doc_id"]: r["score"] for r in language_model_scores(spark.createDataFrame(rows, "doc_id long, text string"), share=share).collect()}
    # Elsewhere x starts both texts and stands before y once in three times; x never follows y but once.
    assert found[1] == pytest.approx((0 + 50 * np.log(1 / 3) + 49 * np.log(1 / 1)) / 100)
    assert found[3] == pytest.approx((0 + np.log(1 / 52)) / 2)


@pytest.mark.parametrize("share, parts", [(0, 1), (0.002, 2), (1, 3)])
def test_language_model_scores_equal_a_plain_count(spark, docs, share, parts):
    lists = [(r["doc_id"], ["", *words_of(r["text"])]) for r in docs.collect()]
    counts = [(Counter(zip(w, w[1:])), Counter(w[:-1]), Counter(w[1:])) for _, w in lists]
    pairs, before, alone = (sum(x, Counter()) for x in zip(*counts))
    expected = {}
    for (doc, words), (own_pairs, own_before, own_alone) in zip(lists, counts):
        others = alone.total() - own_alone.total()
        logs = []
        for a, b in zip(words, words[1:]):
            seen, word = pairs[a, b] - own_pairs[a, b], alone[b] - own_alone[b]
            logs.append(np.log(seen / (before[a] - own_before[a]) if seen else 0.4 * (word or 0.4) / others))
        expected[doc] = (len(logs), pytest.approx(np.mean(logs)) if logs else None)
    found = language_model_scores(docs, share=share, parts=parts).collect()
    assert {r["doc_id"]: (r["n_words"], r["score"]) for r in found} == expected
    assert language_model_scores(docs.limit(0), share=share).count() == 0


def test_quality_separates_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, labels.filter(~unseen))
    scored = docs.join(labels.filter(unseen), "doc_id").select("quality", model.score(F.col("text")).alias("score")).toPandas()
    ranks, good = scored["score"].rank(), scored["quality"] == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.98
    assert ((scored["score"] >= 0.5) == good).mean() > 0.97
    empty = fit_quality(docs, labels.limit(0))
    assert docs.limit(3).select(empty.score(F.col("text")).alias("s")).distinct().count() == 1
