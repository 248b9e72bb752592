"""Trained models and blocked factor scoring on inputs generated by the tests."""

import os
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from clickcart.operators.factors import ITEM_BLOCK, _block_top_n, factor_top_n
from clickcart.schemas import FEATURES


def _planted(spark, n=6000, seed=7):
    """Feature rows whose purchase chance depends strongly on two features."""
    rng = np.random.default_rng(seed)
    df = pd.DataFrame({c: rng.integers(0, 5, n).astype("int64") for c in FEATURES})
    df["item_conversion_rate"] = rng.random(n)
    df["hour"] = rng.integers(0, 24, n).astype("int32")
    logit = -3.0 + 4.0 * df["item_conversion_rate"] + 1.5 * (df["hour"] >= 18)
    df["label"] = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype("int32")
    df["visitorid"] = np.arange(n, dtype="int64")
    df["itemid"] = (np.arange(n) % 97).astype("int64")
    return spark.createDataFrame(df)


def _communities(spark, users=60, items=40, seed=3):
    """Two visitor groups, each touching only its own half of the items."""
    rng = np.random.default_rng(seed)
    rows, held = [], []
    for u in range(users):
        half = u % 2
        own = [i for i in range(items) if i % 2 == half]
        picks = rng.choice(own, size=8, replace=False)
        rows += [(u, int(i), 1.0 + float(rng.integers(0, 3))) for i in picks[:-1]]
        held.append((u, int(picks[-1]), int(rng.choice([i for i in range(items) if i % 2 != half]))))
    w = spark.createDataFrame(rows, "visitorid long, itemid long, weight double")
    return w, held


def _prefers_own_half(users, items, held):
    uf = {r["visitorid"]: np.asarray(r["factors"]) for r in users.collect()}
    itf = {r["itemid"]: np.asarray(r["factors"]) for r in items.collect()}
    wins = [uf[u] @ itf[a] > uf[u] @ itf[b] for u, a, b in held if u in uf and a in itf and b in itf]
    return np.mean(wins)


def test_blocked_top_n_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    users = [(int(u), [float(x) for x in rng.normal(size=4)]) for u in range(30)]
    items = [(int(i), [float(x) for x in rng.normal(size=4)]) for i in range(100, 190)]
    users[3] = (3, [float("nan")] * 4)          # a broken vector: no list
    items[5] = (105, [float("inf"), 0.0, 0.0, 0.0])  # never listed
    items[6] = (106, list(items[7][1]))         # exact tie with item 107
    uf = spark.createDataFrame(users, "visitorid long, factors array<float>")
    itf = spark.createDataFrame(items, "itemid long, factors array<float>")
    got = factor_top_n(uf.select("visitorid"), uf, itf, n=7, user_block=8, item_block=16)
    got = {(r["visitorid"], r["rank"]): r["itemid"] for r in got.collect()}
    u32 = {u: np.asarray(f, np.float32).astype(np.float64) for u, f in users}
    i32 = {i: np.asarray(f, np.float32).astype(np.float64) for i, f in items}
    for u, uv in u32.items():
        scores = [(-(uv @ iv), i) for i, iv in i32.items() if np.isfinite(uv @ iv)]
        expected = [i for _, i in sorted(scores)[:7]]
        assert [got.get((u, r)) for r in range(1, len(expected) + 1)] == expected
        assert (u, len(expected) + 1) not in got
    assert not any(k[0] == 3 for k in got)
    assert all(v != 105 for v in got.values())


def test_top_n_of_a_full_block_needs_little_memory():
    rng = np.random.default_rng(5)
    users = pd.DataFrame({"visitorid": np.arange(300), "factors": list(rng.normal(size=(300, 4)))})
    items = pd.DataFrame({"itemid": np.arange(ITEM_BLOCK), "factors": list(rng.normal(size=(ITEM_BLOCK, 4)))})
    tracemalloc.start()
    top = _block_top_n(3)(users, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(top) == 900
    assert peak < 100e6
