"""Market, risk and brand reports: independent SQL, and small rows for groups and histories."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from entlens.operators.consolidate import with_previous
from entlens.operators.graph import linked_groups


def groups_of(rows):
    """Smallest key that each key reaches over shared values."""
    name = {k: k for k, _ in rows}
    while True:
        held = {}
        for k, v in rows:
            held[v] = min(held.get(v, name[k]), name[k])
        new = {k: min(held[v] for x, v in rows if x == k) for k in name}
        if new == name:
            return name
        name = new


def test_groups_are_linked_over_any_number_of_steps(spark):
    rnd = random.Random(4)
    chain = [(f"k{i:03}", f"c{i + d}") for i in range(60) for d in (0, 1)]
    rnd.shuffle(chain)
    rows = chain + [(f"h{i:03}", "hub") for i in range(300)] + [("alone", "x"), ("h001", "y"), ("z", "y")]
    rows += [(f"r{rnd.randrange(80)}", f"s{rnd.randrange(70)}") for _ in range(90)]
    found = {r.k: r.group for r in linked_groups(spark.createDataFrame(rows, "k string, v string"), "k", "v").collect()}
    want = groups_of(rows)
    several = {g for k, g in want.items() if k != g}
    assert found == {k: g for k, g in want.items() if g in several}


def test_previous_values_across_ranges(spark):
    rows = [("big", i, f"v{i}") for i in range(2000)] + [("small", 1, "a"), ("small", 2, None), ("small", 3, "b")]
    frame = spark.createDataFrame(rows, "k string, n int, v string").repartition(7)
    got = {(r.k, r.n): r.old for r in with_previous(frame, ["k"], [F.col("n").asc()], "v", "old").collect()}
    assert got == {("big", i): f"v{i - 1}" if i else None for i in range(2000)} | {("small", 1): None, ("small", 2): "a", ("small", 3): None}
