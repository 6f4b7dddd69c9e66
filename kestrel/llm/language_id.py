"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over whole labelled texts.  A text is
parsed from left to right into the longest phrases that occur somewhere in them; the
fewer phrases a language needs for each letter, the closer the text is to it.  Every
text is parsed whole, in blocks of ``BLOCK`` characters that are stepped through side
by side; a phrase ends with its block.

All letters of the labelled texts are told apart.  The automata are stored as one
sparse table that grows with the labelled text and not with the size of its alphabet,
so many languages in many scripts fit.

A text that is null or has no letter is ``und`` with score 0.  Ties go to the
language first in alphabetical order.  If no row has a language, every text is
``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.text import slices, with_columns

#: Labelled documents per language that the model learns from, at most.
DOCS_PER_LANGUAGE = 30
#: Longer documents are learned from only where a language has too few others.
USUAL_CHARS = 20_000
BLOCK = 4096
UNKNOWN = "und"
#: Codes of all that is no letter, and of letters that no labelled text has.
GAP, OTHER = 0, 1
#: Failed places for a state's transitions after which the table's full part is left.
CROWDED_TRIES = 20


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automata of several languages.

    From ``state`` the letter with code c leads to ``target[base[state] + c]`` if
    ``owner`` has ``state`` there, and ends the phrase otherwise.  The next phrase
    then begins with that letter, in the state ``first`` has for it and the language.
    """

    languages: list[str]
    roots: np.ndarray
    first: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    letters: np.ndarray


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of each state; from state 0, every substring of ``text`` has a path."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at >= 0:
            known = moves[at][letter]
            if length[known] == length[at] + 1:
                link[new] = known
            else:
                copy = len(moves)
                moves.append(dict(moves[known]))
                length.append(length[at] + 1)
                link.append(link[known])
                while at >= 0 and moves[at].get(letter) == known:
                    moves[at][letter] = copy
                    at = link[at]
                link[known] = link[new] = copy
        last = new
    return moves


def _packed(moves: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, owner and target of one automaton: the transitions of all states laid into
    each other, so that no two take one place."""
    size = sum(map(len, moves))
    widest = max((max(to) for to in moves if to), default=0)
    used = bytearray(2 * size + widest + 1)
    base = np.zeros(len(moves), np.int32)
    begin, single = widest, False
    for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):
        codes = sorted(moves[state])
        if not codes:
            continue
        if len(codes) == 1 and not single:
            begin, single = widest, True  # back to the places left between the others
        at, tries = begin, 0
        while True:
            at = used.find(0, at)
            if at < 0 or at - codes[0] + codes[-1] >= len(used):
                at = len(used) if at < 0 else at
                used.extend(bytes(len(used) // 2 + widest + 1))
            if not any(used[at - codes[0] + c] for c in codes):
                break
            at, tries = at + 1, tries + 1
        for c in codes:
            used[at - codes[0] + c] = 1
        base[state] = at - codes[0]
        # One letter takes the first free place; where places for more are hard to
        # find, the next search begins further on.
        begin = at if tries > CROWDED_TRIES or len(codes) == 1 else begin
    owner = np.full(len(used) + widest + 1, -1, np.int32)
    target = np.zeros(len(owner), np.int32)
    for state, to in enumerate(moves):
        for c, following in to.items():
            owner[base[state] + c], target[base[state] + c] = state, following
    return base, owner, target


def fit(texts: dict[str, list[str]]) -> LanguageModel:
    """A model of the languages that ``texts`` names."""
    languages = sorted(texts)
    joined = {name: " ".join(texts[name]).lower() for name in languages}
    used = sorted({c for text in joined.values() for c in set(text) if c.isalpha()})
    points = np.arange(0x110000)
    letters = np.fromiter((chr(c).isalpha() for c in points), bool, len(points)).astype(np.int32) * OTHER
    for code, letter in enumerate(used, OTHER + 1):
        letters[ord(letter)] = code
        upper = letter.upper()
        if len(upper) == 1:
            letters[ord(upper)] = code
    firsts, roots, parts, states, places = [], [], [], 0, 0
    for name in languages:
        own = letters[np.frombuffer(joined[name].encode("utf-32-le", "replace"), np.uint32)]
        own = own[(own != GAP) | np.concatenate([[True], own[:-1] != GAP])]
        moves = suffix_automaton(own.tolist())
        base, owner, target = _packed(moves)
        first = np.full(len(used) + OTHER + 1, states, np.int32)
        first[list(moves[0])] = np.array(list(moves[0].values()), np.int32) + states
        parts.append((base + places, np.where(owner < 0, -1, owner + states), target + states))
        firsts.append(first)
        roots.append(states)
        states += len(moves)
        places += len(owner)
    # Any letter may be looked up from the last state.
    parts.append((np.zeros(0, np.int32), np.full(len(used) + OTHER + 1, -1), np.zeros(len(used) + OTHER + 1)))
    base, owner, target = (np.concatenate(part).astype(np.int32) for part in zip(*parts))
    first = np.array(firsts, np.int32).reshape(len(languages), len(used) + OTHER + 1)
    return LanguageModel(languages, np.array(roots, np.int32), first, base, owner, target, letters)


def phrases(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text (column) needs in each language (row), and its letters."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    codes = model.letters[points]
    ends = np.cumsum([0, *map(len, texts)])
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != GAP) | (codes[:-1] != GAP)
    kept[ends[:-1][np.diff(ends) > 0]] = True  # a text doesn't go on from the one before
    places = np.concatenate([[0], np.cumsum(kept)])[ends]
    letters = np.concatenate([[0], np.cumsum(codes != GAP)])[ends]
    codes = codes[kept]
    blocks = -(-np.diff(places) // BLOCK)
    text = np.repeat(np.arange(len(texts)), blocks)
    start = places[text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    size = np.minimum(BLOCK, places[text + 1] - start)
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    total = np.zeros((len(model.languages), len(texts)))
    active = np.searchsorted(-size, -np.arange(int(size[0]) if len(size) else 0), side="left")
    state = np.repeat(model.roots[:, None], len(start), 1)
    count = np.ones(state.shape, np.int32)
    for k, n in enumerate(active.tolist()):
        letter = codes[start[:n] + k]
        at = model.base[state[:, :n]] + letter
        ended = model.owner[at] != state[:, :n]
        count[:, :n] += ended
        state[:, :n] = np.where(ended, model.first[:, letter], model.target[at])
    for row, own in zip(total, count, strict=True):
        row += np.bincount(text[order], own, len(texts))
    return total, np.diff(letters)


def learn(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """A model from the whole texts of a bounded sample of ``docs`` (doc_id, text, lang).

    The sample has ``per_language`` documents of each language, or all if there are
    fewer, chosen by a hash of doc_id.
    """
    known = docs.where("lang is not null and text is not null")
    drawn = Window.partitionBy("lang").orderBy("long", "draw", "doc_id")
    rows = (
        known.select("lang", "doc_id", (F.length("text") > USUAL_CHARS).alias("long"), F.xxhash64("doc_id").alias("draw"), "text")
        .withColumn("place", F.row_number().over(drawn))
        .where(F.col("place") <= per_language)
        .select("lang", "text")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for lang, text in sorted(map(tuple, rows)):
        texts.setdefault(lang, []).append(text)
    return fit(texts)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, replacing columns of these names.

    The score is 1 less the ratio of the fewest phrases to the second fewest,
    so 0 where two languages fit alike.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            best = np.full(len(texts), len(names) - 1)
            score = np.zeros(len(texts))
            if len(names) > 1:
                needed, letters = phrases(shared.value, texts)
                best = np.where(letters > 0, needed.argmin(0), best)
                ranked = np.sort(np.vstack([needed, np.full(len(texts), np.inf)]), 0)
                score = np.where(letters > 0, 1 - ranked[0] / np.maximum(ranked[1], 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return kept.mapInArrow(label, with_columns(kept.schema, "lang_pred string, score double"))
