"""Find passwords, keys and tokens in texts.

Patterns name the certain cases.  A small convolutional network reads every
other candidate, a long run of letters, digits and marks, together with the
characters around it, and finds secrets that no pattern describes.  It is
trained here on findings labelled by the patterns.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "learned")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

KEY_CHARS = string.ascii_letters + string.digits + "+/_.=-"

#: The network reads windows of WIDTH characters, STEP apart, from AROUND characters before a candidate to as many after it.
AROUND, WIDTH, STEP = 16, 56, 20

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Certain findings as (start, kind, end), in order."""
    low = text.lower()
    found = []
    if any(word in low for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 12 or more key characters."""
    return [m.span() for m in CANDIDATE.finditer(text)]


def _codes() -> np.ndarray:
    """Classes of characters: other, space, digit, and letters and marks one by one, by which words differ from keys."""
    codes = np.zeros(128, dtype=np.uint8)
    for code, chars in enumerate((" \t\r\n", string.digits, *string.ascii_letters, *"+/_.=-:@\"'"), 1):
        codes[[ord(c) for c in chars]] = code
    return codes


CODES = _codes()
CLASSES = int(CODES.max()) + 1


def passages(text: str) -> list[tuple[int, int, str]]:
    """Candidates as (start, end, passage): each with its surroundings, as long as its windows reach.

    Spaces stand for what is beyond the text, and for other candidates, which are judged on their own.
    """
    spans = candidates(text)
    bare = CANDIDATE.sub(lambda m: " " * len(m[0]), text) if len(spans) > 1 else text
    out = []
    for a, b in spans:
        size = WIDTH + max(0, -(-(b - a + 2 * AROUND - WIDTH) // STEP)) * STEP
        before = bare[max(0, a - AROUND) : a].rjust(AROUND)
        out.append((a, b, (before + text[a:b] + bare[b : a - AROUND + size]).ljust(size)))
    return out


def encode(passage: str) -> np.ndarray:
    """Character classes in the windows of a passage."""
    points = np.frombuffer(passage.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    row = np.where(points < 128, CODES[np.minimum(points, 127)], 0).astype(np.uint8)
    return np.lib.stride_tricks.sliding_window_view(row, WIDTH)[::STEP]


@dataclass
class CharNetwork:
    """One convolution over one-hot characters, the maximum over places, and a logistic output."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    threshold: float = np.inf

    def places(self, x: np.ndarray) -> np.ndarray:
        span = len(self.filters)
        out = self.filters[0][x[:, : x.shape[1] - span + 1]]
        for k in range(1, span):
            out += self.filters[k][x[:, k : x.shape[1] - span + 1 + k]]
        return out + self.bias

    def scores(self, x: np.ndarray) -> np.ndarray:
        # Small parts stay in the processor's cache.
        parts = [np.maximum(self.places(x[i : i + 64]), 0).max(axis=1) for i in range(0, len(x), 64)]
        hidden = np.concatenate([np.zeros((0, len(self.weights))), *parts])
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights + self.offset, -30, 30)))


def train_network(x: np.ndarray, secret: np.ndarray, filters: int = 48, span: int = 6, rounds: int = 12, seed: int = 5) -> CharNetwork:
    """Train by gradient descent with Adam on encoded candidates and their labels."""
    rng = np.random.default_rng(seed)
    net = CharNetwork(rng.normal(0, 0.3, (span, CLASSES, filters)), np.zeros(filters), rng.normal(0, 0.3, filters), 0.0)
    values = [net.filters, net.bias, net.weights, np.zeros(1)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    share = np.where(secret, 0.5 / max(secret.mean(), 1e-9), 0.5 / max(1 - secret.mean(), 1e-9))
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for batch in np.array_split(order, max(1, len(x) // 64)):
            step += 1
            net.offset = float(values[3][0])
            places = net.places(x[batch])
            best = places.argmax(axis=1)
            top = np.take_along_axis(places, best[:, None], axis=1)[:, 0]
            hidden = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ net.weights + net.offset, -30, 30))) - secret[batch]) * share[batch] / len(batch)
            back = error[:, None] * net.weights * (top > 0)
            slopes = [np.zeros_like(net.filters), back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
            unit = np.broadcast_to(np.arange(filters), best.shape)
            for k in range(span):
                np.add.at(slopes[0][k], (np.take_along_axis(x[batch], best + k, axis=1), unit), back)
            for v, g, a, b in zip(values, slopes, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                v -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    net.offset = float(values[3][0])
    net.filters, net.bias = net.filters.astype(np.float32), net.bias.astype(np.float32)
    return net


def training_cases(text: str) -> Iterator[tuple[bool, str]]:
    """(True, key) for each finding of a pattern, and (False, window) for each window of the candidates that none touches."""
    certain = pattern_spans(text)
    for start, kind, end in certain:
        found = text[start:end]
        yield True, (ASSIGN.fullmatch(found)[2] if kind == 0 else found)[: WIDTH - AROUND]
    for a, b, passage in passages(text):
        if not any(a < e and s < b for s, _, e in certain):
            for at in range(0, len(passage) - WIDTH + 1, STEP):
                yield False, passage[at : at + WIDTH]


def _smallest(cases: dict[bytes, str], rows: int) -> dict[bytes, str]:
    return {k: cases[k] for k in sorted(cases)[:rows]}


def sample_cases(docs: DataFrame, rows: int, text_col: str = "text") -> tuple[list[str], list[str]]:
    """Keys and harmless windows from all texts: of each at most ``rows`` different ones, those with the smallest digest."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple[dict[bytes, str], dict[bytes, str]] = ({}, {})
        for batch in batches:
            for text in batch.column(0):
                for secret, case in training_cases(text.as_py() or ""):
                    kept[secret][hashlib.blake2b(case.encode("utf-8", "surrogatepass"), digest_size=12).digest()] = case
                    if len(kept[secret]) > 4 * rows:
                        kept[secret].update(small := _smallest(kept[secret], rows))
                        for key in kept[secret].keys() - small.keys():
                            del kept[secret][key]
        for secret in (False, True):
            small = _smallest(kept[secret], rows)
            yield pa.RecordBatch.from_arrays([pa.array([secret] * len(small), pa.bool_()), pa.array(list(small), pa.binary()), pa.array(list(small.values()), pa.string())], ["secret", "digest", "value"])

    cases = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(found, "secret boolean, digest binary, value string")
    cases = cases.persist()
    keys, windows = ([r.value for r in cases.filter(F.col("secret") == kind).distinct().orderBy("digest").limit(rows).collect()] for kind in (True, False))
    cases.unpersist()
    return keys, windows


#: Characters of keys that the network has to know even if no pattern finds one of them.
ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters, string.ascii_letters + string.digits)


def _path(windows: list[str], rng: np.random.Generator) -> str:
    """Short pieces of harmless runs, joined by marks."""
    return "".join(w[AROUND:][: rng.integers(2, 10)].strip(KEY_CHARS[-6:] + " ") + rng.choice(list("///._-=")) for w in windows)


def place(runs: list[str], windows: list[str], rng: np.random.Generator) -> np.ndarray:
    """Encoded windows with a run each, in place of a harmless one or at the end of a path.

    What the network will judge stands so, or a pattern would have found it.
    """
    out = []
    for run in runs:
        here, *parts = (windows[k] for k in rng.integers(len(windows), size=5))
        lead, after = here[:AROUND], here[AROUND:].lstrip(KEY_CHARS)
        if rng.random() < 0.4:
            lead = _path(parts, rng)[-AROUND:].rjust(AROUND)
        out.append(encode(f"{lead}{run[: WIDTH - AROUND]}{after}".ljust(WIDTH)[:WIDTH])[0])
    return np.array(out)


def drawn_keys(count: int, rng: np.random.Generator) -> list[str]:
    """Random keys of 12 characters or more from each of ALPHABETS."""
    return ["".join(rng.choice(list(ALPHABETS[i % len(ALPHABETS)]), rng.integers(12, WIDTH - AROUND))) for i in range(count)]


def _cycled(items: list[str], count: int) -> list[str]:
    """All items, and again from the first until there are ``count``."""
    return [items[i % len(items)] for i in range(max(len(items), count))]


def fit_secret_network(docs: DataFrame, rows: int = 8000, recall: float = 0.98, text_col: str = "text") -> CharNetwork:
    """Train the network on at most ``rows`` keys that patterns find in the texts, and as many harmless windows.

    One half of them trains it, together with random keys.  On the other the
    threshold finds the share ``recall`` of the keys, midway to the next
    harmless window.  Without keys, or without other candidates, it finds
    nothing.  A secret that no pattern finds is taught as harmless, so texts
    full of such secrets are no good to fit on.
    """
    return fit_cases(*sample_cases(docs, rows, text_col), recall)


def fit_cases(keys: list[str], windows: list[str], recall: float = 0.98) -> CharNetwork:
    """The network for given keys and harmless windows."""
    if not keys or not windows:
        return CharNetwork(np.zeros((1, CLASSES, 1)), np.zeros(1), np.zeros(1), 0.0)
    rng = np.random.default_rng(3)
    # A single case serves both halves.
    (keys, judged_keys), (windows, judged) = ((x[::2], x[1::2] or x) for x in (keys, windows))
    windows = _cycled(windows, 2000)
    taught = [place(_cycled(keys, len(windows)) + drawn_keys(len(windows), rng), windows, rng)]
    taught += [np.concatenate([encode(w) for w in windows]), place([w[AROUND : len(w) - len(w[AROUND:].lstrip(KEY_CHARS))] for w in windows], windows, rng)]
    taught += [place([_path([windows[k] for k in rng.integers(len(windows), size=8)], rng) for _ in windows], windows, rng)]
    net = train_network(np.concatenate(taught), np.arange(sum(map(len, taught))) < len(taught[0]))
    secret, others = net.scores(place(_cycled(judged_keys, 1000), judged, rng)), net.scores(np.concatenate([encode(w) for w in judged]))
    least = np.sort(secret)[int((1 - recall) * len(secret))]
    net.threshold = float((least + others[others < least].max(initial=0.0)) / 2)
    return net


def secret_spans(texts: list[str], net: CharNetwork) -> list[list[Span]]:
    """All findings of each text in order; the network adds candidates that no pattern touches, by their highest window."""
    found = [pattern_spans(t) for t in texts]
    open_ = [(i, a, b, p) for i, t in enumerate(texts) for a, b, p in passages(t) if not any(a < e and s < b for s, _, e in found[i])]
    if open_ and net.threshold < np.inf:
        windows = [encode(p) for *_, p in open_]
        starts = np.cumsum([0, *map(len, windows[:-1])])
        for (i, a, b, _), score in zip(open_, np.maximum.reduceat(net.scores(np.concatenate(windows)), starts), strict=True):
            if score >= net.threshold:
                found[i].append((a, 3, b))
    return [sorted(f) for f in found]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def hide(text: str, spans: list[Span], mask: str) -> str:
    """The text with each run of overlapping findings replaced by the mask."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, net: CharNetwork, mask: str = "[secret]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text.

    Returns (``id_col``, n_assign, n_access, n_hex, base_sha256, spans,
    masked_text) for every row.  ``spans`` lists kind:start:end, in characters,
    by start; base_sha256 is the digest of that list without the network's
    findings.  A null text counts as empty.  Other columns are ignored.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                texts = [t or "" for t in batch.column(1).slice(at, 256).to_pylist()]
                spans = secret_spans(texts, net)
                base = [[s for s in f if s[1] < 3] for f in spans]
                columns = [pa.array([sum(s[1] == k for s in f) for f in base], pa.int64()) for k in range(3)]
                columns += [pa.array([hashlib.sha256(_listed(f).encode()).hexdigest() for f in base]), pa.array([_listed(f) for f in spans]), pa.array([hide(t, f, mask) for t, f in zip(texts, spans, strict=True)])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 256), *columns], ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "masked_text"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scanned, "id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, masked_text string").withColumnRenamed("id", id_col)
