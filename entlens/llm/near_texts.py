"""Groups of texts whose sets of word shingles are alike.

Two sets with a Jaccard similarity of 0.8 differ in at most a quarter as many
shingles as the smaller one has.  A parity sketch splits the shingle hashes of
a text into blocks and keeps the XOR of each block: one differing shingle
changes one block at most, so the number of differing blocks never exceeds the
number of differing shingles.  With more filled blocks than that, two alike
sets must agree on a block, and a join on single blocks finds them.  The
number of blocks depends on the size, in bands, and a text joins every band in
which a partner can lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entlens.llm.components import connected_components
from entlens.llm.keys import repeated_keys
from entlens.llm.words import WordReader, Words, mix, window_starts
from entlens.session import saved


def _band_ends() -> np.ndarray:
    ends = [1]
    while ends[-1] < 1 << 50:
        ends.append(ends[-1] * 3 // 2 + 1)
    return np.array(ends)


#: Largest set size of each band.
BAND_ENDS = _band_ends()


def _text_sets(reader: WordReader, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, by text and hash, and the text of each."""
    at, owner = window_starts(words, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    at, owner = np.r_[at, words.first[short]], np.r_[owner, short]
    hashes = reader.window_hashes(words, at, np.minimum(words.counts[owner], size))
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.int32), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _sketches(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of two bands: the keys of the filled blocks, their texts, and how many a partner must share.

    ``sizes`` holds the set size of each text.  Every text is in the band of its
    own size; texts that a smaller partner in the band below can match are there too.
    """
    own = np.searchsorted(BAND_ENDS, sizes)
    below = np.searchsorted(BAND_ENDS, (4 * sizes + 4) // 5)
    for band, texts in ((own, sizes > 0), (below, (sizes > 0) & (below < own))):
        keep = texts[owner]
        h, o = hashes[keep], owner[keep]
        blocks = np.maximum(64, BAND_ENDS[band] * 27 // 100 + 17).astype(np.uint64)
        block = ((h >> np.uint64(32)) * blocks[o]) >> np.uint64(32)
        start = np.ones(len(h), dtype=bool)
        start[1:] = (block[1:] != block[:-1]) | (o[1:] != o[:-1])
        first = np.flatnonzero(start)
        parity = np.bitwise_xor.reduceat(mix(h + np.uint64(1)), first) if len(first) else h
        o, block = o[first], block[first]
        keys = mix(parity ^ mix((band[o].astype(np.uint64) << np.uint64(48)) + block))
        need = np.maximum(1, np.bincount(o, minlength=len(sizes)) - sizes // 4)
        yield keys, o, need


def _list(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(values.view(np.int64)))


def _by_text(keys: list[np.ndarray], owners: list[np.ndarray], n: int) -> pa.Array:
    k, o = np.concatenate(keys), np.concatenate(owners)
    return _list(np.bincount(o, minlength=n), k[np.argsort(o, kind="stable")])


def _set_prints(texts: DataFrame, size: int) -> DataFrame:
    """Rows (id, n, print_a, print_b): the size of each text's set and a 128-bit print of it."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=True)
        for batch in batches:
            at = 0
            for words in reader.groups(batch.column(1)):
                hashes, owner = _text_sets(reader, words, size)
                cut = np.searchsorted(owner, np.arange(len(words) + 1))
                sums = [np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(x)))] for x in (0x5BD1E995, 0x1B873593)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(words)), pa.array(np.diff(cut)), *(pa.array((s[cut[1:]] - s[cut[:-1]]).view(np.int64)) for s in sums)], ["id", "n", "print_a", "print_b"])
                at += len(words)

    return texts.select("id", "text").mapInArrow(prints, "id long, n long, print_a long, print_b long")


def _candidates(texts: DataFrame, chosen: DataFrame, size: int, partitions: int) -> DataFrame:
    """Rows (id, shingles, keys) of the texts that share as many blocks with others as an alike text must."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=True)
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            at = 0
            for words in reader.groups(batch.column(1)):
                hashes, owner = _text_sets(reader, words, size)
                keys, owners, _ = zip(*_sketches(hashes, owner, np.bincount(owner, minlength=len(words))), strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(words)), _by_text(keys, owners, len(words))], ["id", "keys"])
                at += len(words)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=True)
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            at = 0
            for words in reader.groups(batch.column(1)):
                part = batch.slice(at, len(words))
                at += len(words)
                shared = np.unique(part.column(2).flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
                shared.sort()
                hashes, owner = _text_sets(reader, words, size)
                sets = _list(np.bincount(owner, minlength=len(words)), hashes)
                bands = []
                for k, o, need in _sketches(hashes, owner, np.bincount(owner, minlength=len(words))):
                    place = np.minimum(np.searchsorted(shared, k), len(shared) - 1)
                    found = shared[place] == k
                    k, o = k[found], o[found]
                    spare = np.bincount(o, minlength=len(words)) - need
                    k, o = k[spare[o] >= 0], o[spare[o] >= 0]
                    bands += [_list(np.bincount(o, minlength=len(words)), k), pa.array(spare)]
                enough = (np.maximum(bands[1], bands[3]) >= 0)
                yield pa.RecordBatch.from_arrays([part.column(0), sets, *bands], ["id", "shingles", "keys", "spare", "keys_below", "spare_below"]).filter(pa.array(enough))

    marked = texts.join(chosen.select("id", F.lit(True).alias("chosen")), "id", "left").select("id", "text", "chosen")
    shared = repeated_keys(marked, partitions, blocks).withColumnRenamed("places", "shared")
    return texts.join(shared, "id", "left").select("id", "text", "shared").mapInArrow(kept, "id long, shingles array<long>, keys array<long>, spare long, keys_below array<long>, spare_below long")


def _rarest(found: DataFrame) -> DataFrame:
    """Rows (key, id, weight) of the blocks on which alike texts must meet.

    A text may miss ``spare`` of its shared blocks in a partner.  With the
    blocks of both in one order, the first spare + 1 of each have one in
    common; rare blocks come first, so common passages bring few together.
    The weight is higher for texts whose blocks many others have.
    """
    own = found.select("id", F.lit(0).alias("band"), "spare", F.explode("keys").alias("key"))
    below = found.select("id", F.lit(1).alias("band"), F.col("spare_below").alias("spare"), F.explode("keys_below").alias("key"))
    blocks = own.union(below)
    texts = Window.partitionBy("id", "band")
    counted = blocks.join(blocks.groupBy("key").agg(F.count("*").alias("n")), "key")
    ranked = counted.select("*", F.avg("n").over(texts).alias("weight"), F.row_number().over(texts.orderBy("n", "key")).alias("rank"))
    return ranked.filter("rank <= spare + 1 and n > 1").select("key", "id", "weight")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are alike enough, compared exactly."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Sets of too different size are not alike; only the other pairs are given their sets.
    sizes = sets.select("id", F.size("shingles").alias("n"))
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}")), x)
    pairs = pairs.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b")
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(alike, "a long, b long")


def _pairs_apart(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts (id, component) of different components that can still be alike.

    The finest sketch has one shingle a block.  Of the n shingles of a text, a
    partner with m lacks (5 n - 4 m) / 9 at most, so the two share one of the
    first shingles, in one order, beyond that number.  Rare shingles come
    first, and a text with many of its own meets no one.  Partners are sought
    by narrow classes of size, for each of which the number is known.
    """
    step = 1.06
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(step)))
    shingles = texts.join(sets, "id").select("id", "component", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    ranked = shingles.join(shared, "shingle").withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("uses", "shingle")))
    ranked = ranked.filter("uses > 1 and rank <= n / 5 + 1").withColumn("own", size_class(F.col("n")))
    sought = ranked.withColumn("other", F.explode(F.sequence(size_class(F.floor(F.col("n") * 0.8)), size_class(F.ceil(F.col("n") * 1.25)))))
    fewest = F.greatest(F.floor(F.pow(F.lit(step), F.col("other")) - 1e-6), F.col("n") * 0.8)
    sought = sought.filter(F.col("rank") <= (5 * F.col("n") - 4 * fewest) / 9 + 1).select("shingle", "own", "other", "id", "component")

    # Members of a shingle's largest component need no comparison with each other.
    meeting = ["shingle", "own", "other"]
    parts = sought.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    main = parts.groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    rest = sought.join(main, "shingle").filter("component <> main.component")
    left = rest.select("shingle", "own", "other", F.col("id").alias("a"), F.col("component").alias("of_a"))
    right = sought.select("shingle", F.col("other").alias("own"), F.col("own").alias("other"), F.col("id").alias("b"), F.col("component").alias("of_b"))
    pairs = left.join(right, meeting).filter("of_a <> of_b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_text_groups(docs: DataFrame, size: int = 5, id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """Groups of texts linked, directly or through others, by a Jaccard similarity of at least 0.8.

    A-Z are lower-cased; words are runs of characters other than ASCII white
    space; a set holds the distinct runs of ``size`` words, or the whole text
    if it is shorter.  Texts without words, or null, link with nothing.

    Returns (``id_col``, n_shingles, component_id) for every row, where
    component_id is the smallest id of the group.  Ids must be unique and not
    null; other columns are ignored.

    Equal sets are one class from the start.  Classes that share a block are
    first compared with one of them, and pairs are only formed between texts
    that this leaves in different groups, so a large group costs one
    comparison per member and not one per pair.
    """
    percent = 80
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = rows.repartition(partitions, "id")
    prints = saved(_set_prints(rows, size))
    same = ["n", "print_a", "print_b"]
    member = saved(prints.join(prints.filter("n > 0").groupBy(*same).agg(F.min("id").alias("class")), same, "left").select("id", "n", F.coalesce("class", "id").alias("class")))
    found = saved(_candidates(texts, member.filter("id = class and n > 0"), size, partitions))

    blocks = saved(_rarest(found))
    middle = blocks.groupBy("key").agg(F.max(F.struct("weight", "id")).alias("middle"))
    stars = blocks.join(middle, "key").filter("id <> middle.id").groupBy(F.col("id").alias("a")).agg(F.max("middle").alias("middle")).select("a", F.col("middle.id").alias("b"))
    links = saved(_verified(stars, found, percent))
    group = connected_components(links)

    placed = blocks.join(group, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("key")
    pairs = _pairs_apart(placed.join(split, "key").select("id", "component").distinct(), found)
    more = _verified(pairs, found, percent)
    group = connected_components(links.union(more))

    classes = group.select(F.col("id").alias("class"), "component")
    return member.join(classes, "class", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id"))
