"""The corpus operators against plain versions of what they compute, on small texts that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from entlens.llm import quality, secrets, tokens
from entlens.llm.chats import format_chats
from entlens.llm.licences import NOTICES, PHRASES, find_licences
from entlens.llm.near_texts import near_text_groups
from entlens.llm.packing import pack_texts
from entlens.llm.repeats import COVERS, remove_repeats
from entlens.llm.tokens import count_tokens
from entlens.llm.unigram import SPACE as MARKER, PieceCodec, build_trie, segment
from entlens.llm.vectors import near_vectors
from entlens.session import saved

SPACE = r"[\x20\x09-\x0d]+"
ODD = [(9001, None), (9002, ""), (9003, " \t\n"), (9004, "x " * 100), (9005, "A b"), (9006, " a  B "), (9007, "y" * 30_000)]


def split(text):
    return [w for w in re.split(SPACE, text or "") if w]


def frame(spark, rows):
    """Texts with further columns whose names the operators use inside."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("other")).withColumn("places", F.lit(1)).repartition(4)


def related_texts(seed, n=200, size=400):
    """Made-up texts of a few originals with small changes."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(size)] + ["é", "A"]
    first = [[rnd.choice(words) for _ in range(rnd.choice([5, 8, 12, 40, 90]))] for _ in range(25)]
    rows = []
    for i in range(n):
        text = list(rnd.choice(first))
        for _ in range(rnd.choice([0, 0, 1, 2, 4])):
            text[rnd.randrange(len(text))] = rnd.choice(words)
        rows.append((i * 3 + 1, rnd.choice([" ", "\n", "  "]).join(text)))
    return rows + [(8000, rows[3][1]), *ODD]


class Groups:
    def __init__(self, ids):
        self.up = {i: i for i in ids}

    def find(self, i):
        while self.up[i] != i:
            i = self.up[i]
        return i

    def link(self, a, b):
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)


@pytest.mark.parametrize("period", COVERS)
def test_covers_hold_every_difference(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


@pytest.mark.parametrize("window", [35, 6])
def test_repeats(spark, window):
    rows = related_texts(1)
    texts = {i: split(t) for i, t in rows}
    seen = Counter(tuple(w[k : k + window]) for w in texts.values() for k in range(len(w) - window + 1))
    want = {}
    for i, w in texts.items():
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(k, k + window)}
        want[i] = (len(w), len(gone), hashlib.sha256(" ".join(x for j, x in enumerate(w) if j not in gone).encode()).hexdigest())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(frame(spark, rows), window).collect()} == want


def test_near_texts(spark):
    rows = related_texts(2)
    sets = {}
    for i, t in rows:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    groups = Groups(sets)
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                groups.link(a, b)
    want = {i: (len(s), groups.find(i)) for i, s in sets.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_text_groups(frame(spark, rows)).collect()} == want


def test_saved_steps_leave_no_shuffle_files(spark):
    def written():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ").split()
        return {b for b in blocks if b.startswith("shuffle_")}

    before = written()
    rows = saved(spark.range(1000).repartition(3, "id").groupBy((F.col("id") % 7).alias("k")).count())
    deadline = time.time() + 20
    while written() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not written() - before
    assert sorted(r["count"] for r in rows.collect()) == [142] * 1 + [143] * 6


def test_texts_are_hashed_where_their_keys_are_packed(spark):
    """A task then needs one Python process, not two."""
    plan = remove_repeats(frame(spark, related_texts(1)))._jdf.queryExecution().executedPlan().toString().splitlines()
    steps = [re.sub(r"^\W*(\*\(\d+\) )?", "", line).split(" ")[0] for line in plan]
    assert "MapInArrow" in steps
    assert ("MapInArrow", "MapInArrow") not in zip(steps, steps[1:])


def test_token_counts_and_packing(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rnd = random.Random(3)
    chars = "ab Z1'\n\té́ß!?<|>İK中" + chr(0x558)
    rows = [(i, "".join(rnd.choice(chars) for _ in range(rnd.randint(0, 50)))) for i in range(400)]
    rows += [(500, "a <|endoftext|> b"), (501, "hello, World. " * 4000), *ODD]
    docs = frame(spark, rows)
    counted = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = {i: (len((t or "").encode()), len(counted.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, f"{folder}/byte_bpe_50k.json").collect()} == want

    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in pack_texts(docs, f"{folder}/word_bpe_49k.json", capacity=512).collect():
        ids[r.doc_id][r.start] = np.frombuffer(r.token_ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in rows:
        assert [x for _, part in sorted(ids[i].items()) for x in part] == [*words.encode(t or "", add_special_tokens=False).ids, 1]
    for parts in map(sorted, sequences.values()):
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(parts[-1]) <= 512
    total = sum(n for parts in sequences.values() for _, n in parts)
    assert len(sequences) <= 1.02 * total / 512 + 1


def test_words_are_known_whatever_stands_beside_them(monkeypatch):
    """Marks, line breaks and case make no new words of which the library must be asked."""
    asked, learn = set(), tokens.PieceMemo.learn
    monkeypatch.setattr(tokens.PieceMemo, "learn", lambda self, pieces: asked.update(pieces) or learn(self, pieces))
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", "rb") as f:
        data = f.read()
    texts = ["Word%%%\nNext word's END... 12", "Élan\tNEXT “word” end"]
    library = Tokenizer.from_buffer(data)
    assert [np.frombuffer(x, "<u4").tolist() for x in tokens.token_ids(data)(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert asked == {"“word”"}


def test_unigram_finds_the_best_pieces():
    pieces = [(300 + i, p, s) for i, (p, s) in enumerate({"a": -3.0, "b": -3.5, "ab": -5.0, "ba": -4.0, "bab": -9.0, "é": -2.0, "aé": -6.5}.items())]
    trie = build_trie(pieces, np.arange(256))
    score = {p: s for _, p, s in pieces}
    name = {i: p for i, p, _ in pieces}

    def best(text):
        return max((score[text[:k]] + best(text[k:]) for k in range(1, len(text) + 1) if text[:k] in score), default=0.0) if text else 0.0

    rnd = random.Random(4)
    words = ["".join(rnd.choice("abé") for _ in range(rnd.randint(1, 9))) for _ in range(200)]
    for word, ids in zip(words, segment(trie, words), strict=True):
        assert "".join(name[i] for i in ids) == word and sum(score[name[i]] for i in ids) == pytest.approx(best(word))
    assert segment(trie, ["aZ"])[0].tolist() == [300, ord("Z")]


def test_pieces_decode_to_the_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        codec = PieceCodec(f.read())
    texts = ["", " ", "  two  spaces ", "é 中文 \U0001f600\x00\t\n", "z" * 500]
    assert [codec.decode(i) for i in codec.encode(texts)] == texts


def test_whole_texts_get_the_best_pieces(spark, sf0001):
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as f:
        codec = PieceCodec(f.read())
    pieces = {codec.text[i].decode(errors="replace").replace(" ", MARKER): i for i in np.unique(codec.trie.piece[codec.trie.piece >= 0])}
    for word in ("the", "people", "because", "water"):
        assert len(codec.encode([word])[0]) == 4
    texts = [r.text[:400] for r in spark.read.parquet(f"{sf0001}/documents.parquet").filter("length(text) > 50").orderBy("doc_id").limit(60).collect()]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        marked = MARKER + text.replace(" ", MARKER)
        best = [0.0]
        for end in range(1, len(marked) + 1):
            known = [best[at] + codec.trie.score[pieces[marked[at:end]]] for at in range(max(0, end - 40), end) if marked[at:end] in pieces]
            single = [] if marked[end - 1] in pieces else [best[-1] + codec.trie.unknown]
            best.append(max(known + single))
        numbers, bytes_ = np.frombuffer(ids, "<u4"), set(codec.trie.byte_ids.tolist())
        unknown = sum(c not in pieces for c in marked)
        assert sum(codec.trie.score[i] for i in numbers if i not in bytes_) + unknown * codec.trie.unknown == pytest.approx(best[-1])


def test_vectors_of_many_labels_and_levels(spark, monkeypatch):
    rng = np.random.default_rng(5)
    monkeypatch.setattr("entlens.llm.vectors.BRANCHES", 3)
    x = rng.normal(size=(700, 6))
    x[350:] = x[:350] + rng.normal(size=(350, 6)) * 0.12
    labels = [0] * 600 + list(range(1, 101))
    rows = [(i, v.tolist(), c, "other") for i, (v, c) in enumerate(zip(x, labels, strict=True))]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, space string"), cell_size=25).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
    assert near.sum() > 900


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    first = rng.normal(size=(12, 8))
    rows = [(i, (first[i % 12] + rng.normal(size=8) * 0.08).tolist(), int(i % 3)) for i in range(150)]
    rows += [(200 + i, rows[7][1], 1) for i in range(4)]
    bad = [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, [1.0, None], 1), (304, [], 1), (305, rows[7][1], None)]
    groups, links = Groups([r[0] for r in rows + bad]), Counter()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    for i, _, a in rows:
        for j, _, b in rows:
            if i != j and a == b and unit[i] @ unit[j] >= 0.98:
                links[i] += 1
                groups.link(i, j)
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(vectors, cell_size=20).collect()}
    assert got == {i: (links[i], groups.find(i), groups.find(i) == i) for i in groups.up}


def test_licences(spark):
    rows = [(1, "MIT License, mit license! cc by-nc"), (2, "x " + NOTICES["mit"].replace("obtaining", "getting") + " y"), (3, "mit licen" + chr(0x212A) + "se"), *ODD]
    got = {r.doc_id: r for r in find_licences(frame(spark, rows)).collect()}
    for i, t in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        at = [(k, label) for k in range(len(words)) for p, label in PHRASES.items() if words[k : k + len(p.split())] == p.split()]
        assert (got[i].n_words, got[i].n_base, got[i].base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (got[i].first_word, got[i].last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
    assert got[2].labels == "mit" and 0.6 <= got[2].score < 1


def test_every_notice_has_its_own_label(spark):
    names = sorted(NOTICES)
    got = {r.doc_id: r for r in find_licences(frame(spark, [(i, f"x {NOTICES[n]} y") for i, n in enumerate(names)])).collect()}
    assert {"bsd", "isc", "mpl", "lgpl"} < set(names) and [got[i].labels for i in range(len(names))] == names


def test_phrases_of_notices_are_no_quotations(spark):
    rows = [(1, "At the desk you may obtain a copy of the map"), (2, "It is given free of charge to any person who asks")]
    assert [(r.labels, r.score) for r in find_licences(frame(spark, rows)).collect()] == [("", 0.0)] * 2


def test_quality(spark):
    rnd = random.Random(6)
    # Made-up good texts, and bad ones full of symbols.
    good = [(i, " ".join("".join(rnd.choice("aeinrst") for _ in range(rnd.randint(2, 9))) for _ in range(60))) for i in range(300)]
    bad = [(400 + i, " ".join(w + "%%%" for w in good[i][1].split())) for i in range(30)]
    docs = frame(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:200]] + [(i, 0) for i, _ in bad[:20]], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.rate_quality(docs, quality.fit_quality_forest(docs, labels)).collect()}
    assert len(got) == 337 and all(got[i].base_failed and not got[i].kept for i, _ in ODD)
    assert sum(got[i].kept for i, _ in good[200:]) >= 95 and not any(got[i].kept for i, _ in bad[20:])
    assert got[9004].n_repeat_words == 100 and got[400].n_symbols == 180


def test_secrets(spark):
    rnd = random.Random(7)
    key = lambda n, chars="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789": "".join(rnd.choice(chars) for _ in range(n))
    word = lambda: key(rnd.randint(4, 9), "abcdefghijklmnopqrstuvwxyz")
    # All credentials here are random characters made up for the test.
    rows = [(i, f"{word()} {word()} token = {key(rnd.randint(24, 38))} {word()} {word()}") if i % 2 else (i, f"{word()} to {word()}.{word()}{i}@example.com or {word()} www.{word()}{i % 9}.com/{word()} {word()}") for i in range(400)]
    deep = "//www.example.com/library/reading/articles/history/the-old-harbour7/"
    docs = frame(spark, [*rows, (900, f"é bare {key(36)} end"), (904, f"so {key(28, string.ascii_letters)} end"), (902, f"{deep}{key(24)} end"), (903, f"{deep} end"), (901, "token=abc password: 'x1234567890y' AKIA" + "A" * 14 + " 0123456789abcdef0"), *ODD])
    # Fitted without the texts judged below: a key that no pattern finds would be taught as harmless.
    net = secrets.fit_secret_network(frame(spark, rows))
    got = {r.doc_id: r for r in secrets.find_secrets(docs, net).collect()}
    assert got[900].spans == "learned:7:43" and got[900].masked_text == "é bare [secret] end"
    assert len(deep) > 40 and got[902].spans == f"learned:0:{len(deep) + 24}" and got[903].spans == ""
    assert got[904].spans == "learned:3:31"
    assert (got[901].n_assign, got[901].n_access, got[901].n_hex) == (1, 1, 1)
    assert sum(got[i].spans != "" for i in range(0, 400, 2)) <= 4 and got[9001].spans == "" and got[9001].masked_text == ""


def test_rare_secrets_are_learned(spark):
    rnd = random.Random(8)
    # The credentials are random characters made up for the test.
    key = lambda: "".join(rnd.choice(string.ascii_letters + string.digits) for _ in range(32))
    rows = [(i, f"see www.example{i}.com/about for more") for i in range(600)] + [(600, f"token = {key()}")]
    net = secrets.fit_secret_network(frame(spark, rows), rows=20)
    assert secrets.secret_spans([f"so {key()} end"], net) == [[(3, 3, 35)]]


def test_secrets_are_found_among_lookalikes(spark):
    rnd = random.Random(9)
    # The credentials, and the harmless numbers that look like them, are random characters made up for the test.
    key = lambda: "".join(rnd.choice(string.ascii_letters + string.digits) for _ in range(32))
    rows = [(i, f"token = {key()} end" if i % 2 else f"order {key()} sent") for i in range(600)]
    net = secrets.fit_secret_network(frame(spark, rows))
    assert sum(map(bool, secrets.secret_spans([f"order {key()} sent" for _ in range(100)], net))) >= 90


def test_chats(spark):
    # Made-up turns; conversation 2 continues 1, and 3 repeats 2.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (4, 0, "user", "hi there"), (5, 0, None, None), (None, 0, "user", "lost")]
    turns += [(c, *t) for c in (2, 3) for t in ((0, "user", "hi"), (1, "assistant", "yes"), (2, "user", "bye"), (2, "user", "bye"))]
    got = {r.conv_id: (r.n_turns, r.chat) for r in format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), "{role}: ", "\n").collect()}
    assert got == {2: (3, "user: hi\nassistant: yes\nuser: bye\n"), 4: (1, "user: hi there\n"), 5: (1, "unknown: \n")}


def test_empty_tables(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string")
    for out in (remove_repeats(docs), near_text_groups(docs), find_licences(docs), count_tokens(docs, f"{folder}/byte_bpe_50k.json"), pack_texts(docs, f"{folder}/word_bpe_49k.json")):
        assert out.count() == 0
    assert secrets.find_secrets(docs, secrets.fit_secret_network(docs)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.rate_quality(docs, quality.fit_quality_forest(docs, labels)).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
