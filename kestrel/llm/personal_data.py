"""Find and remove personal data, and the terms that give it away.

E-mail and IP addresses, card numbers (Luhn-checked) and phone numbers are
found by fixed patterns.  What is found is an *entity*.  A word reveals an entity
if nearly all documents that hold the word hold the entity too.  Its disclosure is
``together / (holders + doubt)``: the documents with both, of those with the word.
The doubt is ``DOUBT`` for each word that lies between the two on average, divided
by the information in the entity (1 if one document holds it, 0 if all do).  So a
name beside an address is judged by a single document, a word further away needs
more of them, and an address in every footer is given away by nothing.  Words with
a disclosure of ``MIN_DISCLOSURE`` are spans of the kind ``term``, wherever they
occur.  A word under ``TERM_BYTES`` must have a capital near some entity, as names
do; in a small corpus a rare "at" would pass for one.

Entities are counted exactly.  The counts of those in several documents are broadcast
``ENTITIES_AT_ONCE`` at a time and the words ``TERMS_AT_ONCE``; more take further scans
of the documents.  Null and empty texts have no spans, repeated rows count as documents
of their own, and texts of any length are searched whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.spans import Span, apart_from, characters_before
from kestrel.llm.text import (
    WHITESPACE,
    slices,
    text_bytes,
    with_columns,
    word_bounds,
    word_hashes,
    word_table,
    written,
)

KINDS = ("email", "ip", "card", "phone")
#: Shorter words, in bytes, count only if written with a capital.
TERM_BYTES = 5
#: Documents without the entity that a word of distance is worth.
DOUBT = 0.02
MIN_DISCLOSURE = 0.9
TERMS_AT_ONCE = 1_000_000
SIEVE_BITS = 20
#: Entities of several documents whose counts are in memory at a time; more take further scans.
ENTITIES_AT_ONCE = 2_000_000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORDS = word_table(WHITESPACE + b".,;:!?()[]\"'|<>#*$%&", lower=True)
SPANS = "spans array<struct<kind:string,first:int,last:int>>"
SPAN_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "first": pa.int32(), "last": pa.int32()})
)


def entities(text: str) -> list[Span]:
    """Spans of each kind in order, leftmost first and apart within a kind."""
    found = _emails(text)
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
        found += [("card", *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
        found += [
            ("phone", *m.span())
            for m in PHONE.finditer(text)
            if 9 <= len(DIGIT.findall(m[0])) <= 15
        ]
    return found


def _emails(text: str) -> list[Span]:
    """Each ``@`` with the longest name before it and a domain after it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else free
        if domain:
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    if len(text) > 37:
        return False
    digits = [int(c) for c in text if c not in " -"]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


class _Words:
    """The words of a batch with their hashes and places in characters."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        starts, ends, self.firsts = word_bounds(data, offsets, WORDS)
        self.hashes = word_hashes(data, starts, ends, WORDS).view(np.int64)
        self.long = ends - starts >= TERM_BYTES
        before = characters_before(data)
        base = np.repeat(before[offsets[:-1]], np.diff(self.firsts))
        self.starts, self.ends = before[starts] - base, before[ends] - base


def _code(entity: str) -> int:
    """A 64-bit hash of ``entity``, the same on every machine."""
    digest = blake2b(entity.encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _entity_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The code of each different entity of each text."""
    for batch in slices(batches):
        codes: list[int] = []
        for text in batch.column("text").to_pylist():
            codes += {_code(text[start:end]) for _, start, end in entities(text or "")}
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64())], ["entity"])


class _Rarity:
    """How far words may reveal the entities of one part, told by the documents that hold them.

    The entities are parted by their code modulo ``parts``.  Those that ``codes`` does
    not list are in one document.
    """

    def __init__(self, part: int, parts: int, codes: np.ndarray, holders: np.ndarray, size: int, min_disclosure: float):
        order = np.argsort(codes)
        self.part, self.parts, self.codes = part, parts, codes[order]
        counts = np.append(holders[order], 1).astype(float)
        information = np.log((size + 1) / np.minimum(counts, size)) / np.log(size + 1)
        self.doubts = DOUBT / information
        # In k documents a word reveals with a total doubt of k (1 / min_disclosure - 1) at
        # most on average, so in none of them it is further away than k times that allows.
        reach = counts**2 * (1 / min_disclosure - 1) / self.doubts
        self.reach = np.minimum(reach + 1e-6, 1 << 30).astype(np.int32)

    def of(self, code: int) -> tuple[float, int] | None:
        """Doubt for a word of distance, and the distance from which no word can reveal."""
        if code % self.parts != self.part:
            return None
        at = int(np.searchsorted(self.codes, code))
        if at == len(self.codes) or self.codes[at] != code:
            at = len(self.codes)
        return float(self.doubts[at]), int(self.reach[at])


def _words_around(text: str, words: _Words, row: int, rarity: _Rarity) -> Iterator[tuple]:
    """For each entity of a text: its code, and the words in reach with doubt and name-likeness."""
    own = slice(words.firsts[row], words.firsts[row + 1])
    hashes, starts, ends = words.hashes[own], words.starts[own], words.ends[own]
    free = np.ones(len(hashes), bool)
    places: dict[int, list[tuple[int, int]]] = {}
    for _, start, end in entities(text):
        low = int(np.searchsorted(ends, start, side="right"))
        high = int(np.searchsorted(starts, end))
        free[low:high] = False
        places.setdefault(_code(text[start:end]), []).append((low, high))
    for code, bounds in places.items():
        known = rarity.of(code)
        if known is None:
            continue
        doubt, limit = known
        at, away = [], []
        for low, high in bounds:
            before = np.arange(max(0, low - limit), low)
            after = np.arange(high, min(len(hashes), high + limit))
            at += [before, after]
            away += [low - before, after - high + 1]
        at, away = np.concatenate(at), np.concatenate(away)
        at, away = at[free[at]], away[free[at]]
        if not len(at):
            continue
        order = np.lexsort((away, hashes[at]))
        at, away = at[order], away[order]
        first = np.flatnonzero(np.diff(hashes[at], prepend=~hashes[at[0]]))
        capital = np.array([text[start].isupper() for start in starts[at].tolist()])
        named = np.logical_or.reduceat(words.long[own][at] | capital, first)
        yield code, hashes[at[first]], away[first] * doubt, named


def _sieve(terms: np.ndarray) -> np.ndarray:
    flags = np.zeros(1 << SIEVE_BITS, bool)
    flags[terms] = True
    return flags


def _bucket(terms: np.ndarray) -> np.ndarray:
    return terms & ((1 << SIEVE_BITS) - 1)


def _near_terms(texts: DataFrame, rarity: _Rarity, min_disclosure: float) -> DataFrame:
    """term, the holders that it may have at most to reveal an entity of one part, and whether it is named."""
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, found = None, []
            for row, text in enumerate(batch.column("text").to_pylist()):
                if not entities(text or ""):
                    continue
                words = words or _Words(batch.column("text"))
                for code, terms, doubt, named in _words_around(text, words, row, shared.value):
                    found.append((np.full(len(terms), code), terms, doubt, named))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(part)) for part in zip(*found, strict=True)],
                    ["entity", "term", "doubt", "named"],
                )

    most = F.count("*") / F.lit(min_disclosure) - F.avg("doubt")
    return (
        texts.mapInArrow(near, "entity long, term long, doubt double, named boolean")
        .groupBy("entity", "term")
        .agg(most.alias("most"), F.max("named").alias("named"))
        .groupBy("term")
        .agg(F.max("most").alias("most"), F.max("named").alias("named"))
    )


def revealing_terms(docs: DataFrame, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """term (hash) of each word that reveals some entity of ``docs``."""
    texts = docs.select("text")
    shared = written(
        texts.mapInArrow(_entity_codes, "entity long").groupBy("entity").count().where("count > 1"),
        "shared-entities",
    )
    size, parts = max(1, docs.count()), max(1, math.ceil(shared.count() / ENTITIES_AT_ONCE))
    near = []
    for part in range(parts):
        held = shared.where(F.pmod("entity", F.lit(parts)) == part).toPandas()
        rarity = _Rarity(
            part, parts, held["entity"].to_numpy(np.int64), held["count"].to_numpy(), size, min_disclosure
        )
        near.append(written(_near_terms(texts, rarity, min_disclosure), "near-terms"))
    together = (
        reduce(DataFrame.unionAll, near)
        .groupBy("term")
        .agg(F.max("most").alias("most"), F.max("named").alias("named"))
        .where("named and most >= 1")
        .select("term", "most")
    )
    bucket = F.col("term").bitwiseAND((1 << SIEVE_BITS) - 1)
    wanted = together.select(bucket.alias("bucket")).distinct().toPandas()["bucket"]
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(wanted.to_numpy(np.int64)))

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _Words(batch.column("text"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.firsts))
            held = sieve.value[_bucket(words.hashes)]
            pairs = np.unique(np.stack([row[held], words.hashes[held]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1])], ["term"])

    holders = texts.mapInArrow(holding, "term long").groupBy("term").agg(F.count("*").alias("n"))
    return together.join(holders, "term").where("n <= most + 1e-9").select("term")


def find_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: entities by kind and place, then revealing terms.

    Terms inside an entity are part of it.  A column ``spans`` is replaced.
    """
    terms = written(terms, "revealing-terms")
    found = docs.drop("spans")
    names = found.columns
    schema = with_columns(found.schema, SPANS)
    blocks = max(1, math.ceil(terms.count() / TERMS_AT_ONCE))
    for k in range(blocks):
        block = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k).toPandas()["term"]
        shared = docs.sparkSession.sparkContext.broadcast(np.sort(block.to_numpy(np.int64)))

        def mark(batches, shared=shared):
            known = shared.value
            sieve = _sieve(_bucket(known))
            for batch in slices(batches):
                if "spans" in batch.schema.names:
                    spans = [
                        [(s["kind"], s["first"], s["last"]) for s in row]
                        for row in batch.column("spans").to_pylist()
                    ]
                else:
                    spans = [entities(text or "") for text in batch.column("text").to_pylist()]
                if len(known):
                    words = _Words(batch.column("text"))
                    at = np.flatnonzero(sieve[_bucket(words.hashes)])
                    place = np.searchsorted(known, words.hashes[at])
                    at = at[known[np.minimum(place, len(known) - 1)] == words.hashes[at]]
                    rows = np.searchsorted(words.firsts, at, side="right") - 1
                    places = zip(rows.tolist(), words.starts[at].tolist(), words.ends[at].tolist())
                    for row, start, end in places:
                        spans[row] += apart_from([("term", start, end)], spans[row])
                    for row in set(rows.tolist()):
                        spans[row].sort(key=lambda span: ((*KINDS, "term").index(span[0]), span[1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name) for name in names),
                        pa.array(
                            [[dict(zip(("kind", "first", "last"), s)) for s in row] for row in spans],
                            SPAN_TYPE,
                        ),
                    ],
                    [*names, "spans"],
                )

        found = found.mapInArrow(mark, schema)
    return found


def sanitise(found: DataFrame) -> DataFrame:
    """``found`` with each entity generalised to its kind, as in ``[email]``, and terms removed."""
    names = found.drop("spans").columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                end = None
                for span in sorted(spans, key=lambda s: (s["first"], s["last"]), reverse=True):
                    if end is not None and span["last"] > end:
                        span["last"] = end
                    mark = "" if span["kind"] == "term" else f"[{span['kind']}]"
                    text, end = texts[row], span["first"]
                    texts[row] = text[:end] + mark + text[max(end, span["last"]) :]
            columns = {name: batch.column(name) for name in names}
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return found.mapInArrow(replace, found.drop("spans").schema)
