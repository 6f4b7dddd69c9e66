"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short, the parts are encoded, and
neighbours are joined on the way up.  A join re-encodes a window around the
boundary that grows until it starts and ends at a *sure cut*: a place where a
letter, digit or punctuation mark is followed by a space, tab or line break, or a
Chinese, Japanese or Korean letter by a comma, stop or other common mark.
Every match of the split pattern ends at such a place, whatever stands around
it, so the tokens outside the window are those of the whole text.  If a half
has no sure cut it is encoded again whole.  Decoding concatenates the tokens'
bytes up the same tree.

A null text counts as empty and has no tokens; special tokens' strings are
ordinary text; repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kestrel.llm.text import slices, with_columns

#: The published split pattern of the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Characters that a leaf of the tree holds at most.
LEAF_CHARS = 1_024
#: Ids that are decoded in one piece at most.
LEAF_IDS = 16_384
#: Characters on either side of a boundary in the first window of a join.
WINDOW_CHARS = 64
SURE_CUT = regex.compile(
    r"(?<=[\p{L}\p{N}\p{P}])(?=[ \t\n\r])"
    r"|(?<=[\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3])(?=[,.!?:;\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f])"
)


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}
        )
        self._tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self._tokens[rank] = token
        self.names = [str(rank) for rank in range(len(self._tokens))]

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
        """Token ids of ``text``, equal to encoding it in one piece."""
        if len(text) <= leaf_chars:
            return self._encoding.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(
            left, self.encode(left, leaf_chars), right, self.encode(right, leaf_chars)
        )

    def _join(self, left: str, a: list[int], right: str, b: list[int]) -> list[int]:
        start, end = _last_cut(left), _first_cut(right)
        before = self._count_over(reversed(a), len(left[start:].encode()))
        after = self._count_over(b, len(right[:end].encode()))
        window = self._encoding.encode_ordinary(left[start:] + right[:end])
        return a[: len(a) - before] + window + b[after:]

    def _count_over(self, ids: Iterable[int], n_bytes: int) -> int:
        """How many of the first ``ids`` cover ``n_bytes``, which end at a sure cut."""
        count = 0
        for token in ids:
            if n_bytes <= 0:
                break
            n_bytes -= len(self._tokens[token])
            count += 1
        return count

    def decode(self, ids: Sequence[int]) -> bytes:
        """Bytes of the tokens; halves are decoded apart and concatenated."""
        if len(ids) > LEAF_IDS:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        return b"".join(map(self._tokens.__getitem__, ids))


def _last_cut(text: str) -> int:
    """The last sure cut of ``text``, found in a growing window; 0 if none."""
    width = WINDOW_CHARS
    while True:
        low = max(0, len(text) - width)
        cuts = [m.start() for m in SURE_CUT.finditer(text, low)]
        if cuts or low == 0:
            return cuts[-1] if cuts else 0
        width *= 4


def _first_cut(text: str) -> int:
    """The first sure cut of ``text`` after its start; its length if none."""
    found = SURE_CUT.search(text, 1)
    return found.start() if found else len(text)


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``, under a megabyte, read where the session runs."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


def encode_documents(
    docs: DataFrame, ranks: bytes, text: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) for each whole text.

    The ids are decoded again at once, and an error is raised if they do not
    give the text back.  A column ``token_ids`` in ``docs`` is replaced.
    """
    kept = docs.drop("token_ids")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            ids = [codec.encode(t) for t in texts]
            if any(codec.decode(x) != t.encode() for x, t in zip(ids, texts, strict=True)):
                raise ValueError("The rank file cannot express every text")
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.asarray(x, np.int32) for x in ids])
            array = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, array], [*batch.schema.names, "token_ids"]
            )

    return kept.mapInArrow(encode, with_columns(kept.schema, "token_ids array<int>"))


def decode_documents(
    encoded: DataFrame, ranks: bytes, ids: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``encoded`` with its ids replaced by ``decoded`` (binary), their bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    source = encoded.drop("decoded")
    rest = [c for c in source.columns if c != ids]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for batch in batches:
            texts = [codec.decode(x or []) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(texts, pa.binary())],
                [*rest, "decoded"],
            )

    return source.mapInArrow(decode, with_columns(source.select(*rest).schema, "decoded binary"))


def round_trip_digests(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids and of the bytes decoded from them.

    Both directions run in one pass, so no ids are written or shuffled.  The
    ids are hashed as decimals joined by one space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for batch in slices(batches):
            counts, id_hashes, text_hashes = [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids))
                listed = " ".join(map(codec.names.__getitem__, ids))
                id_hashes.append(hashlib.sha256(listed.encode()).hexdigest())
                text_hashes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(id_hashes, pa.string()),
                    pa.array(text_hashes, pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
