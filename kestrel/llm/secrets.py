"""Find secrets by fixed patterns and a small character network.

The patterns find assignments to names such as ``password`` or ``token``, access
key ids and long hexadecimal strings.  Every other *candidate*, a run of
``CANDIDATE_CHARS`` or more key characters that mixes letters and digits, or small
letters and capitals, is judged by a convolutional network.  It sees both ends of the
candidate and the characters around it, and is trained on labelled findings: values
that a pattern names are secrets; long words, numbers, and strings such as slugs,
dated paths, UUIDs, file names and model numbers are not.  Its logits are calibrated on
findings held out from training, and the threshold is the highest that still reaches
the wanted recall there.

Null and empty texts have no spans, repeated rows get the same spans each, and texts
of any length are searched whole.  A model fitted without findings of both labels adds
none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.spans import Span, apart_from, characters_before
from kestrel.llm.text import slices, text_bytes, with_columns, word_bounds, written

KINDS = ("assign", "access", "hex")
CANDIDATE_CHARS = 12
#: Characters shown to the network: around the candidate on each side, and of each of its ends.
BEFORE, END = 16, 24
#: Characters shown from the candidate's start on.
SHOWN = 2 * END + BEFORE
#: Findings that the network learns from at most: secrets, plain words and numbers, and harmless mixed strings.
MAX_FINDINGS = 12_000
RECALL = 0.98

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
CAPITALS_WITHIN = re.compile("[a-z][A-Z]")
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters of keys; those that patterns find may all be of one kind.
ALPHABETS = (
    DIGITS + LOWER,
    DIGITS + UPPER,
    DIGITS + LOWER + UPPER,
    DIGITS + LOWER + UPPER + "+/",
    DIGITS + LOWER + UPPER + "-_",
)
#: Random keys of each alphabet that stand in for one named value.
KEYS_DRAWN = 4
KEY_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS = "spans array<struct<kind:string,first:int,last:int>>"
SPAN_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "first": pa.int32(), "last": pa.int32()})
)


def _only(kept: bytes) -> np.ndarray:
    """A byte table for ``word_bounds`` whose words are runs of ``kept``."""
    table = np.zeros(256, np.uint8)
    table[list(kept)] = 1
    return table


#: Words that harmless strings are made of; letters within a key are none.
WORD = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z]{2,14}(?![A-Za-z0-9+/_=-])")
HEX, KEY = _only(b"0123456789abcdef"), _only(KEY_BYTES)


def _runs(texts: pa.Array, table: np.ndarray, least: int) -> list[list[tuple[int, int]]]:
    """Start and end, in characters, of each text's runs of ``least`` or more."""
    data, offsets = text_bytes(texts)
    starts, ends, _ = word_bounds(data, offsets, table)
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    before = characters_before(data)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    base = before[offsets[rows]]
    found: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    places = zip(rows.tolist(), (before[starts] - base).tolist(), (before[ends] - base).tolist())
    for row, start, end in places:
        found[row].append((start, end))
    return found


def pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """What the fixed patterns find in each text, by start and then kind."""
    found = []
    for text, runs in zip(texts.to_pylist(), _runs(texts, HEX, 16), strict=True):
        text = text or ""
        spans = [("hex", start, end) for start, end in runs]
        folded = text.lower()
        if any(name in folded for name in NAMES):
            spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
        if "AKIA" in text:
            spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
        found.append(sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))
    return found


def _is_mixed(run: str) -> bool:
    """Whether ``run`` mixes letters with digits, or capitals with small letters again and again."""
    if any(c.isdigit() for c in run):
        return any(c.isalpha() for c in run)
    return len(CAPITALS_WITHIN.findall(run)) > 1


def candidates(texts: pa.Array, taken: list[list[Span]]) -> list[list[tuple[int, int]]]:
    """Mixed runs of key characters that overlap no span of ``taken``."""
    found = []
    for text, runs, spans in zip(
        texts.to_pylist(), _runs(texts, KEY, CANDIDATE_CHARS), taken, strict=True
    ):
        mixed = [
            ("", start, end)
            for start, end in runs
            if _is_mixed(text[start:end])
        ]
        found.append([(start, end) for _, start, end in apart_from(mixed, spans)])
    return found


def window(text: str, start: int, end: int) -> np.ndarray:
    """Character codes of both ends of a candidate and around it.

    Places without a character are 0, and all characters but ASCII have one code.
    """
    first, last = text[start : min(end, start + END)], text[max(start, end - END) : end]
    before, after = text[max(0, start - BEFORE) : start], text[end : end + BEFORE]
    shown = before.rjust(BEFORE, "\0") + first.ljust(END, "\0") + last.rjust(END, "\0") + after.ljust(BEFORE, "\0")
    codes = np.frombuffer(shown.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, 127).astype(np.int64)


def exchanged(text: str, start: int, end: int, value: str) -> np.ndarray:
    """The window of ``value`` as if it stood in ``text`` in place of what is from ``start`` to ``end``."""
    before, after = text[max(0, start - BEFORE) : start], text[end : end + BEFORE]
    return window(before + value + after, len(before), len(before) + len(value))


def random_keys(rng: Random) -> Iterator[str]:
    """Keys of random characters of each alphabet, of 12 to 60 characters, mostly short."""
    for alphabet in ALPHABETS * KEYS_DRAWN:
        yield "".join(rng.choices(alphabet, k=int(12 * 5 ** rng.random())))


def harmless_strings(words: list[str], rng: Random) -> Iterator[str]:
    """Strings that mix letters and digits, or capitals and small letters, and are no secrets."""

    def some(least: int, most: int) -> list[str]:
        return rng.choices(words, k=rng.randint(least, most))

    def drawn(alphabet: str, least: int, most: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(least, most)))

    year, month, day = rng.randint(1970, 2039), rng.randint(1, 12), rng.randint(1, 28)
    number = str(int(10 ** rng.uniform(0, 6)))
    joint = rng.choice("-_/")
    yield joint.join([*some(1, 4), number, *some(0, 3)])
    yield joint.join([number, *some(2, 5)])
    yield f"{rng.choice(('', '/'))}{year}/{month:02}/{day:02}/" + "-".join(some(1, 6))
    yield joint.join([*some(1, 3), f"{year}-{month:02}-{day:02}"])
    yield f"{year}{month:02}{day:02}T{drawn(DIGITS, 6, 6)}Z"
    yield "-".join(drawn(DIGITS + "abcdef", n, n) for n in (8, 4, 4, 4, 12))
    yield "-".join([drawn(UPPER, 2, 4), drawn(DIGITS, 3, 5) + drawn(UPPER, 0, 2), drawn(DIGITS, 2, 4)])
    first, *rest = some(2, 5)
    yield first + "".join(word.capitalize() for word in rest) + rng.choice(("", number[:2]))
    yield "_".join([*some(1, 3), f"v{rng.randint(1, 30)}", *some(0, 1)])


@dataclass
class Network:
    """Embedding, one convolution, the maximum over places, and a logistic output."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0
    #: Share of secrets among the held-out findings that reach the threshold.
    precision: float | None = None

    WIDTH = 5

    @classmethod
    def new(cls, filters: int = 24, size: int = 8, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        return cls(
            {
                "embed": rng.normal(0, 0.5, (128, size)),
                "filter": rng.normal(0, (2 / cls.WIDTH / size) ** 0.5, (cls.WIDTH * size, filters)),
                "bias": np.zeros(filters),
                "out": rng.normal(0, 0.1, filters),
                "base": np.zeros(1),
            }
        )

    def _forward(self, codes: np.ndarray):
        w = self.weights
        shown = np.lib.stride_tricks.sliding_window_view(codes, self.WIDTH, axis=1)
        patches = w["embed"][shown].reshape(*shown.shape[:2], -1)
        places = patches @ w["filter"] + w["bias"]
        best = places.argmax(1)
        top = np.maximum(np.take_along_axis(places, best[:, None], 1)[:, 0], 0)
        return shown, patches, best, top, top @ w["out"] + w["base"][0]

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        logits = [self._forward(codes[k : k + 512])[-1] for k in range(0, len(codes), 512)]
        logits = np.concatenate([np.zeros(0), *logits])
        return _sigmoid(self.scale * logits + self.shift)

    def slopes(self, codes: np.ndarray, secret: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss for each weight."""
        w = self.weights
        shown, patches, best, top, logits = self._forward(codes)
        error = (_sigmoid(logits) - secret) / len(codes)
        back = error[:, None] * w["out"] * (top > 0)
        row = np.arange(len(codes))[:, None]
        chosen = patches[row, best]
        embed = np.zeros_like(w["embed"])
        to_patch = (back[:, :, None] * w["filter"].T).reshape(*back.shape, self.WIDTH, -1)
        np.add.at(embed, shown[row, best], to_patch)
        return {
            "embed": embed,
            "filter": np.einsum("nf,nfd->df", back, chosen),
            "bias": back.sum(0),
            "out": top.T @ error,
            "base": error.sum(keepdims=True),
        }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(codes: np.ndarray, secret: np.ndarray, recall: float = RECALL, epochs: int = 6) -> Network:
    """A network fitted to labelled windows, calibrated on the fifth that it has not seen."""
    network = Network.new()
    if len(set(secret.tolist())) < 2:
        return network
    order = np.random.default_rng(11).permutation(len(codes))
    held_out, learned = order[: len(order) // 5], order[len(order) // 5 :]
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step = 0
    for _ in range(epochs):
        for k in range(0, len(learned), 64):
            step += 1
            rows = learned[k : k + 64]
            for name, slope in network.slopes(codes[rows], secret[rows]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                network.weights[name] -= (
                    0.01 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                )
    _calibrate(network, codes[held_out], secret[held_out], recall)
    return network


def _calibrate(network: Network, codes, secret, recall: float) -> None:
    """Fit scale and shift of the logits, then the highest threshold of enough recall."""
    if len(set(secret.tolist())) < 2:
        return
    logits = np.concatenate([network._forward(codes[k : k + 512])[-1] for k in range(0, len(codes), 512)])
    spread = logits.std() or 1.0
    unit, scale, shift = logits / spread, 1.0, 0.0
    for _ in range(500):
        error = _sigmoid(scale * unit + shift) - secret
        scale, shift = scale - (error * unit).mean() - 1e-3 * scale, shift - error.mean()
    network.scale, network.shift = scale / spread, shift
    found = np.sort(network.probabilities(codes)[secret == 1])
    network.threshold = float(found[int((1 - recall) * len(found))])
    network.precision = float(secret[network.probabilities(codes) >= network.threshold].mean())


def pattern_findings(docs: DataFrame, max_findings: int = MAX_FINDINGS) -> pd.DataFrame:
    """Labelled findings taken from ``docs``: codes (window) and secret (0 or 1).

    Values that an assignment or access pattern finds are secrets, shown with and
    without their name, so that the network knows them in prose too, and random keys of
    other alphabets and lengths are shown in their place.  Long words and numbers are not, nor
    are harmless strings made of a text's words and shown in place of one of them.
    Other mixed runs may be secrets that no pattern knows; they have no label.  A third
    of ``max_findings`` at most come from each of these groups, chosen from all
    documents by a hash of the window.
    """
    share = max_findings // 3
    plain, secret, harmless = range(3)

    def draw(shown: bytes) -> bytes:
        return blake2b(shown, digest_size=8).digest()

    def first_drawn(windows: set[bytes]) -> set[bytes]:
        return set(sorted(windows, key=draw)[:share])

    def of_text(text: str, spans: list[Span], runs: list[tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
        for kind, start, end in spans:
            if kind == "access":
                yield secret, window(text, start, end)
            elif kind == "assign":
                value = ASSIGN.match(text, start).start(1)
                yield secret, window(text, value, end)
                quoted = end + (text[end : end + 1] in ("'", '"'))
                rng = Random(crc32(text[value:end].encode()))
                yield secret, exchanged(text, start, quoted, text[value:end])
                for key in random_keys(rng):
                    yield secret, exchanged(text, start, quoted, key)
        for _, start, end in apart_from([("", *run) for run in runs], spans):
            if not _is_mixed(text[start:end]):
                yield plain, window(text, start, end)
        rng = Random(crc32(text.encode()))
        at = rng.randint(0, len(text))
        near = [m.span() for m in WORD.finditer(text, at, at + 400)]
        if near:
            words = [text[start:end].lower() for start, end in near]
            for value in harmless_strings(words, rng):
                if len(value) >= CANDIDATE_CHARS:
                    yield harmless, exchanged(text, *rng.choice(near), value)

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[set[bytes]] = [set(), set(), set()]
        for batch in slices(batches):
            texts = batch.column("text")
            found = zip(texts.to_pylist(), pattern_spans(texts), _runs(texts, KEY, CANDIDATE_CHARS), strict=True)
            for text, spans, runs in found:
                for group, codes in of_text(text or "", spans, runs):
                    kept[group].add(codes.astype(np.uint8).tobytes())
            kept = [first_drawn(own) if len(own) > 2 * share else own for own in kept]
        for group, own in enumerate(kept):
            shown = sorted(first_drawn(own))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shown, pa.binary()),
                    pa.array([group] * len(shown), pa.int32()),
                    pa.array(map(draw, shown), pa.binary()),
                ],
                ["codes", "group", "draw"],
            )

    found = written(
        docs.select("text").mapInArrow(findings, "codes binary, group int, draw binary").distinct(),
        "secret-findings",
    )
    # The first digits of the draws tell which findings can be among the first, so few are sorted.
    digits = F.substring(F.hex("draw"), 1, 3)
    held = found.groupBy("group", digits.alias("digits")).count().toPandas().sort_values("digits")
    drawn = []
    for k in range(3):
        own = held[held["group"] == k]
        enough = own["digits"][own["count"].cumsum() >= share]
        last = enough.iloc[0] if len(enough) else "FFF"
        drawn.append(found.where((F.col("group") == k) & (digits <= last)).orderBy("draw", "codes").limit(share))
    label = (F.col("group") == secret).cast("int").alias("secret")
    frame = reduce(DataFrame.unionAll, drawn).select("codes", label).toPandas()
    frame["codes"] = [list(shown) for shown in frame["codes"]]
    return frame


def fit(findings: pd.DataFrame, recall: float = RECALL) -> Network:
    """A network trained on labelled findings (codes, secret)."""
    codes = np.array(findings["codes"].tolist(), np.int64).reshape(-1, BEFORE + SHOWN)
    return train(codes, findings["secret"].to_numpy(float), recall)


def find_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``spans`` by start: pattern findings, and ``model`` for the network's.

    A column ``spans`` in ``docs`` is replaced.
    """
    kept = docs.drop("spans")
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            spans = pattern_spans(texts)
            values = texts.to_pylist()
            places = [(r, *p) for r, own in enumerate(candidates(texts, spans)) for p in own]
            if places:
                codes = np.stack([window(values[row], *place) for row, *place in places])
                likely = shared.value.probabilities(codes) >= shared.value.threshold
                for (row, start, end), secret in zip(places, likely.tolist(), strict=True):
                    if secret:
                        spans[row].append(("model", start, end))
            rows = [
                [dict(zip(("kind", "first", "last"), s)) for s in sorted(own, key=lambda s: s[1])]
                for own in spans
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, SPAN_TYPE)], [*batch.schema.names, "spans"]
            )

    return kept.mapInArrow(find, with_columns(kept.schema, SPANS))
