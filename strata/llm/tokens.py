"""Token ids and counts of whole texts by a ``tokenizers`` vocabulary file.

A space between two characters that are not white space always ends a token in the
vocabularies handled here, so the parts between such spaces are encoded once each and
looked up afterwards.  Documents too long for one call are encoded in overlapping chunks.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.tables import texts_of

# White space of any kind, more than any splitting rule knows.
_SPACE = r"[\s\x1c-\x1f\x85\u180e\u200b\ufeff]"
# A space that ends a token: no white space of any kind stands beside it.
BREAK = re.compile(f"(?<!{_SPACE})(?<!^) (?!{_SPACE}|$)")
# Characters that some splitting rules take for white space, and the separator used here.
_ODD = "\0\u180e\u200b\ufeff"
# Symbols that form a token of their own behind a letter or number.
_TAIL = ".,;:!?*$%&#"
# Parts remembered by one Python worker, and the longest part worth remembering.
REMEMBERED = 1_000_000
LONGEST_PART = 40


class PartEncoder:
    """Encodes texts part by part; ``value`` turns the ids of a part into what is kept."""

    def __init__(self, path: str, value):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.value = value
        self.known: dict[str, object] = {}
        self.splits = _breaks_at_spaces(spec)

    def encode(self, text: str) -> list:
        """The values of the text's parts, in order."""
        if not self.splits:
            return self._fresh([text])
        if " ".join(text.split()) == text.replace("\n", " ") and not any(x in text for x in _ODD):
            # Single spaces and line ends only: both end a token.
            parts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        else:
            parts = [text] if "\0" in text else BREAK.sub("\0 ", text).split("\0")
        try:
            return [self.known[x] for x in parts]
        except KeyError:
            return self._learn(parts)

    def _learn(self, parts: list[str]) -> list:
        """The values of parts of which some are new; new parts are encoded without their last symbols."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = {}
        for part in parts:
            if part not in known:
                head = part.rstrip(_TAIL)
                new[part] = (head, part[len(head) :]) if head and head[-1].isalnum() else (part, "")
        heads = list({x for pair in new.values() for x in pair if x not in known})
        found = dict(zip(heads, self._fresh(heads)))
        found.update((part, self._value(found, head) + self._value(found, tail)) for part, (head, tail) in new.items() if tail)
        values = [found[x] if x in found else known[x] for x in parts]
        known.update((x, v) for x, v in found.items() if len(x) <= LONGEST_PART)
        return values

    def _value(self, found: dict, part: str):
        return found[part] if part in found else self.known[part]

    def _fresh(self, parts: list[str]) -> list:
        return [self.value(code.ids) for code in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]


def _breaks_at_spaces(spec: dict) -> bool:
    """Whether the vocabulary's splitting rules end a token at every ``BREAK``."""
    steps = spec.get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    first = steps[0]
    own_rule = first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space")
    words = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    return bool(own_rule or words)


@lru_cache(maxsize=4)
def encoder(path: str, kind: str) -> PartEncoder:
    """One encoder per worker and vocabulary: ``kind`` is ``ids`` (little-endian 32-bit) or ``count``."""
    # Spark runs a worker per core, so the library needs no threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PartEncoder(path, len if kind == "count" else _packed)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a long text, encoded in overlapping chunks.

    Two neighbouring chunks are spliced at a ``BREAK`` in their overlap where both encodings
    end a token and agree on the tokens up to the next one; without such a place the overlap
    widens, and at last the chunk itself grows, so the count is that of the whole text.
    """
    total, start, size = 0, 0, chunk
    left = _spans(tokenizer, text, 0, size)
    while start + size < len(text):
        end, reach = start + size, overlap
        while True:
            reach = min(reach, end - start)
            right_start = end - reach
            right = _spans(tokenizer, text, right_start, right_start + chunk + reach)
            cut = _common_break(text, left, right, right_start, end)
            if cut is not None or right_start == start:
                break
            reach *= 2
        if cut is None:
            size *= 2
            left = _spans(tokenizer, text, start, start + size)
            continue
        total += sum(1 for a, b in left if b <= cut)
        left = [x for x in right if x[0] >= cut]
        start, size = cut, right_start + chunk + reach - cut
    return total + len(left)


def _spans(tokenizer: Tokenizer, text: str, start: int, end: int) -> list[tuple[int, int]]:
    code = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [(start + a, start + b) for a, b in code.offsets]


def _common_break(text: str, left: list, right: list, start: int, end: int) -> int | None:
    """A place in text[start:end] where both encodings can be joined."""
    breaks = [m.start() for m in BREAK.finditer(text, start + 1, end - 1)]
    for cut, after in zip(breaks[len(breaks) // 2 :], breaks[len(breaks) // 2 + 1 :]):
        ours, theirs = ([x for x in spans if x[1] > cut and x[0] < after] for spans in (left, right))
        if ours == theirs and all(a >= cut and b <= after for a, b in ours):
            return cut
    return None


def _count(batches: Iterator[pa.RecordBatch], path: str, chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    parts = encoder(path, "count")
    for batch in batches:
        counts = [
            sum(parts.encode(text)) if len(text) <= chunk else count_in_chunks(parts.tokenizer, text, chunk, overlap)
            for text in (x.as_py() for x in batch.column("text"))
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = 16_384, overlap: int = 512) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    A NULL text is empty and has no tokens.  Texts of more than ``chunk`` characters are
    encoded in chunks that share ``overlap`` characters; the count is that of one call.
    """
    texts = texts_of(docs, id_col, text_col).select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    return texts.mapInArrow(partial(_count, path=tokenizer_path, chunk=chunk, overlap=overlap), "doc_id long, n_bytes long, n_tokens long")


def _pieces(batches: Iterator[pa.RecordBatch], path: str, most: int, end_id: int) -> Iterator[pa.RecordBatch]:
    parts, end = encoder(path, "ids"), end_id.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = b"".join(parts.encode(text.as_py())) + end
            n = len(ids) // 4
            cuts = [0, *range((n - 1) % most + 1, n + 1, most)]
            rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        columns = zip(*rows) if rows else [()] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, tokenizer_path: str, most: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every document, closed by ``end_id``, in pieces of at most ``most`` ids.

    Only longer documents are cut; their first piece takes the remainder, all others are
    full.  A NULL text is empty and gives the end id alone.  Returns ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    return texts_of(docs, id_col, text_col).mapInArrow(
        partial(_pieces, path=tokenizer_path, most=most, end_id=end_id), "doc_id long, piece int, start long, length long, ids binary"
    )
