"""Unigram segmentation of texts into the pieces of a SentencePiece file, and back.

The best segmentation is the one with the highest sum of piece scores.  It is
found by the Viterbi algorithm over a double-array trie, for many words at a
time: each step of the trie is one numpy operation over all of them.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entlens.llm.tokens import LONGEST_PIECE, REMEMBERED, text_groups

#: Stands for a space in pieces.
SPACE = "\u2581"

#: A word with the markers before it, or markers at the end; no piece reaches across.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass
class PieceTrie:
    """Pieces as a double array over their bytes: the child of node n by byte b is base[n] + b if check agrees."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    byte_ids: np.ndarray
    unknown: float


def build_trie(pieces: list[tuple[int, str, float]], byte_ids: np.ndarray) -> PieceTrie:
    """``pieces`` are (id, text, score); ``byte_ids`` the ids of the 256 single bytes for everything else."""
    root: dict = {}
    for number, text, _ in pieces:
        node = root
        for b in text.encode():
            node = node.setdefault(b, {})
        node[-1] = number
    base, check, piece = [0], [0], [-1]
    todo, start = deque([(0, root)]), 0
    while todo:
        at, node = todo.popleft()
        piece[at] = node.get(-1, -1)
        children = [b for b in node if b >= 0]
        if not children:
            continue
        start = max(1, start - 64)  # what lies further back stays unused, so that the search is short
        while True:
            if start + 256 > len(check):
                base, check, piece = base + [0] * 65_536, check + [-1] * 65_536, piece + [-1] * 65_536
            if all(check[start + b] < 0 for b in children):
                break
            start += 1
        base[at] = start
        for b in children:
            check[start + b] = at
            todo.append((start + b, node[b]))
    base, check, piece = np.array(base), np.array(check), np.array(piece)
    used = int(base.max()) + 256
    score = np.zeros(max(number for number, _, _ in pieces) + 1)
    for number, _, s in pieces:
        score[number] = s
    return PieceTrie(base[:used].copy(), check[:used].copy(), piece[:used].copy(), score, byte_ids, float(score.min()) - 10)


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Scores as logarithms of frequencies.

    The scores of a pair-merging model are whole numbers that only tell the
    order of merging, most frequent pieces first.  By Zipf's law the frequency
    of a piece is inverse to its place.  Other scores are logarithms already.
    """
    if (scores % 1).any():
        return scores
    places = np.empty(len(scores))
    places[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
    return -np.log(places * (1 / places).sum())


def load_trie(model: bytes) -> PieceTrie:
    """The pieces and log scores of a SentencePiece file with byte fallback."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(sp.get_piece_size()) if not (sp.is_unknown(i) or sp.is_control(i) or sp.is_byte(i) or sp.is_unused(i))]
    byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    scores = log_scores(np.array([sp.get_score(i) for i in plain]))
    return build_trie([(i, sp.id_to_piece(i), s) for i, s in zip(plain, scores.tolist(), strict=True)], byte_ids)


def segment(trie: PieceTrie, words: list[str]) -> list[np.ndarray]:
    """Ids of the best pieces of each word."""
    data = [w.encode() for w in words]
    out: list = [None] * len(words)
    order = sorted(range(len(words)), key=lambda i: len(data[i]))
    # Words of like length go together, so that little is computed for nothing.
    at = 0
    while at < len(order):
        longest = max(8, len(data[order[at]]) * 5 // 4)
        to = at
        while to < len(order) and to - at < 20_000 and len(data[order[to]]) <= longest:
            to += 1
        group = order[at:to]
        for i, ids in zip(group, _segment([data[i] for i in group], trie), strict=True):
            out[i] = ids
        at = to
    return out


def _segment(data: list[bytes], trie: PieceTrie) -> Iterator[np.ndarray]:
    n, width = len(data), max(map(len, data))
    grid = np.frombuffer(b"".join(d.ljust(width, b"\0") for d in data), np.uint8).reshape(n, width).astype(np.int64)
    size = np.array([len(d) for d in data])
    best = np.full((n, width + 1), -np.inf)
    best[:, 0] = 0
    came, how = np.zeros((n, width + 1), np.int64), np.full((n, width + 1), -1, np.int64)
    for start in range(width):
        rows = np.flatnonzero((size > start) & ((grid[:, start] & 0xC0) != 0x80))
        if not len(rows):
            continue
        first = grid[rows, start]
        char = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
        known = np.zeros(len(rows), dtype=bool)
        live, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for end in range(start + 1, width + 1):
            step = trie.base[node] + grid[rows[live], end - 1]
            ok = (size[rows[live]] >= end) & (trie.check[step] == node) & (step > 0)
            live, node = live[ok], step[ok]
            if not len(live):
                break
            whole = trie.piece[node] >= 0
            r, number = rows[live[whole]], trie.piece[node[whole]]
            known[live[whole]] |= end - start == char[live[whole]]
            total = best[r, start] + trie.score[number]
            better = total > best[r, end]
            r, number = r[better], number[better]
            best[r, end], came[r, end], how[r, end] = total[better], start, number
        r, end = rows[~known], start + char[~known]
        better = best[r, start] + trie.unknown > best[r, end]
        r, end = r[better], end[better]
        best[r, end], came[r, end], how[r, end] = best[r, start] + trie.unknown, start, -1
    for i, d in enumerate(data):
        ids, end = [], len(d)
        while end:
            start, number = int(came[i, end]), int(how[i, end])
            ids += [number] if number >= 0 else trie.byte_ids[list(d[start:end])][::-1].tolist()
            end = start
        yield np.array(ids[::-1], dtype="<u4")


def split_words(text: str) -> list[str]:
    """Words of a text with markers for its spaces and one before it."""
    return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


class PieceCodec:
    """Encodes and decodes texts; segments each distinct word once."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.trie, self.known = load_trie(model), {}
        self.text = [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(map(sp.id_to_piece, range(sp.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        parts = [split_words(t) for t in texts]
        new = list(set().union(*parts) - self.known.keys())
        found = dict(zip(new, (ids.tobytes() for ids in segment(self.trie, new)), strict=True))
        ids = self.known | found if any(len(w) > LONGEST_PIECE for w in new) else self.known
        self.known.update((w, v) for w, v in found.items() if len(w) <= LONGEST_PIECE)
        return [b"".join(map(ids.__getitem__, p)) for p in parts]

    def decode(self, ids: bytes) -> str:
        """The text; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:].decode(errors="replace")


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id_col``, token_ids, n_tokens, decoded_text) of every whole text.

    token_ids are little-endian unsigned 32-bit numbers.  decoded_text is made
    from them and equals the text, except that a marker character in the text
    comes back as a space.  Null and empty texts have no ids.  Other columns
    are ignored.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for at, texts in text_groups(batch.column(1)):
                ids = codec.encode(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(map(codec.decode, ids), pa.string())], ["id", "token_ids", "n_tokens", "decoded_text"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(coded, "id long, token_ids binary, n_tokens long, decoded_text string").withColumnRenamed("id", id_col)
