"""Token counts and token ids of whole texts, as the ``tokenizers`` library gives them.

A corpus repeats its words, so the library sees each distinct piece of text
once per task, and texts look their pieces up.  The tokenizer file is read on
the driver and sent with the tasks; its size is fixed.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Pieces that a task remembers; beyond that it starts afresh, which bounds its memory.
REMEMBERED = 400_000

#: Longer pieces are not remembered.
LONGEST_PIECE = 64

#: The split of byte-level BPE into pre-tokens.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters whose class is the same in every version of Unicode in use.
SETTLED = r"[\x00-\u0557\u2000-\u206f\u20a0-\u2bff\u3000-\ua4cf\uac00-\ud7a3]*"


class PieceMemo:
    """What the library gives for distinct pieces of text, each asked for once."""

    def __init__(self, tokenizer: Tokenizer, value: Callable):
        self.tokenizer, self.value, self.known = tokenizer, value, {}

    def learn(self, pieces: set[str]) -> dict:
        """The values of at least these pieces."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [p for p in pieces if p not in self.known]
        found = dict(zip(new, map(self.value, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        self.known.update((p, v) for p, v in found.items() if len(p) <= LONGEST_PIECE)
        return self.known if all(len(p) <= LONGEST_PIECE for p in new) else self.known | found


def load_tokenizer(data: bytes) -> Tokenizer:
    """The tokenizer of a file's content, on one thread: Spark already runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_buffer(data)


def text_groups(column: pa.Array, size: int = 256) -> Iterator[tuple[int, list[str]]]:
    """A few texts at a time, with the place of the first; null counts as empty."""
    for at in range(0, len(column), size):
        yield at, [t or "" for t in column.slice(at, size).to_pylist()]


def is_byte_level(config: dict) -> bool:
    """Whether a tokenizer file splits texts by BYTE_LEVEL and changes nothing else."""
    split = config.get("pre_tokenizer") or {}
    return not config.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text by a byte-level BPE file of the ``tokenizers`` library.

    Returns (``id_col``, n_bytes, n_tokens, over_limit) for every row; n_bytes
    is the length in UTF-8 and over_limit tells whether n_tokens exceeds
    ``limit``.  No tokens are added; special tokens written out in a text count
    as the library takes them, as one token.  A null text counts as empty.
    Other columns are ignored.

    Each text becomes the frequencies of its distinct pre-tokens, the pieces of
    each distinct pre-token are counted once, and the two are joined and summed
    inside the task, so nothing is shuffled and no ids are built per text.
    """
    with open(tokenizer_file, "rb") as f:
        data = f.read()
    config = json.loads(data)
    if not is_byte_level(config):
        raise ValueError("the file must hold a byte-level tokenizer without a normalizer or a prefix space")
    special = [t["content"] for t in config.get("added_tokens", [])]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(data)
        split, settled = regex.compile(BYTE_LEVEL).findall, regex.compile(SETTLED).fullmatch
        memo = PieceMemo(tokenizer, len)

        def pretokens(text: str) -> Counter:
            if settled(text):
                return Counter(split(text))
            return Counter(text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text))

        for batch in batches:
            for at, texts in text_groups(batch.column(1)):
                plain = [not any(s in t for s in special) for t in texts]
                uses = [pretokens(t) if p else Counter() for t, p in zip(texts, plain, strict=True)]
                pieces = memo.learn(set().union(*uses))
                n = [sum(pieces[p] * k for p, k in u.items()) if ok else len(tokenizer.encode(t, add_special_tokens=False)) for t, u, ok in zip(texts, uses, plain, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    out = rows.mapInArrow(counted, "id long, n_bytes long, n_tokens long")
    return out.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


#: Lower-case letters and digits of plain texts, in place of Unicode's classes: other signs of such texts are neither.
PLAIN_CLASSES = {r"\p{L}": "a-z\u00df-\u00f6\u00f8-\u00ff", r"\p{N}": "0-9"}

#: Texts of ASCII signs and Western letters, in which case and word limits are the same for every library.
PLAIN = r"[\t\n\r\x20-\x7e\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*"


class WordIds(dict):
    """The ids of lower-case words, each asked from the model when it is first met."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model.tokenize
        self.letters = {i: tokenizer.pre_tokenizer.pre_tokenize_str(chr(i))[0][0] for i in range(128, 256) if chr(i).isalpha()}

    def __missing__(self, word: str) -> bytes:
        ids = array("I", [t.id for t in self.model(word if word.isascii() else word.translate(self.letters))]).tobytes()
        if len(word) <= LONGEST_PIECE:
            self[word] = ids
        return ids


def word_pattern(config: dict) -> str:
    """How a tokenizer file that lower-cases texts and drops white space finds the words of plain ones."""
    split, *_ = (config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    if split.get("type") != "Split" or not split.get("invert") or {"type": "Lowercase"} not in (config.get("normalizer") or {}).get("normalizers", []):
        raise ValueError("the file must hold a tokenizer that lower-cases texts and keeps the words that a pattern finds")
    pattern = split["pattern"]["Regex"]
    for name, letters in PLAIN_CLASSES.items():
        pattern = pattern.replace(name, letters)
    return pattern


def token_ids(tokenizer_data: bytes) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, as little-endian unsigned 32-bit numbers.

    For tokenizers that drop white space and case, so that the parts of a text
    between spaces have the same ids alone as within the text.  Words of plain
    texts go to the model without the steps before it, once for all spellings;
    parts with other signs or special tokens go to the library as they are.
    """
    tokenizer, config = load_tokenizer(tokenizer_data), json.loads(tokenizer_data)
    special = [t["content"] for t in config.get("added_tokens", [])]
    words_of, settled = re.compile(word_pattern(config)).findall, re.compile(PLAIN).fullmatch
    memo, known = PieceMemo(tokenizer, lambda e: array("I", e.ids).tobytes()), WordIds(tokenizer)

    def is_plain(text: str) -> bool:
        return settled(text) is not None and not any(s in text for s in special)

    def plain_ids(text: str) -> bytes:
        return b"".join(map(known.__getitem__, words_of(text.lower())))

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
        parts = [None if is_plain(t) else [(p, is_plain(p)) for p in t.split(" ")] for t in texts]
        ids = memo.learn({p for found in parts if found for p, plain in found if not plain})
        return [plain_ids(t) if found is None else b"".join(plain_ids(p) if plain else ids[p] for p, plain in found) for t, found in zip(texts, parts, strict=True)]

    return encode
