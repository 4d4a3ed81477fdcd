"""The search for dependencies and keys against brute force, and how few column sets it groups."""

import random
from itertools import combinations

import pytest

from quarry.operators.dependencies import DependencySearch, all_dependencies


def plain(rows, cols, max_size):
    """Minimal dependencies and all keys, by comparing the groups of every column set."""
    at = {c: i for i, c in enumerate(cols)}
    values = lambda s, r: tuple(r[at[c]] for c in s)
    holds = lambda s, a: len({values(s, r) for r in rows}) == len({values((*s, a), r) for r in rows})
    fds = {(s, a) for k in range(1, max_size + 1) for s in combinations(sorted(cols), k) for a in cols if a not in s and holds(s, a)}
    fds = {(s, a) for s, a in fds if not holds((), a) and not any((t, a) in fds for k in range(1, len(s)) for t in combinations(s, k))}
    keys = {s for k in range(1, max_size + 1) for s in combinations(sorted(cols), k) if len({values(s, r) for r in rows}) == len(rows)}
    return fds, {(s, not any(t in keys for k in range(1, len(s)) for t in combinations(s, k))) for s in keys}


@pytest.mark.parametrize("sample_rows", [500, 2])
@pytest.mark.parametrize("kind", ["mixed", "repeated", "one", "none"])
def test_search_equals_brute_force(spark, kind, sample_rows):
    rng = random.Random(4)
    cols = ["e", "b", "c", "a", "d"]
    rows = [(i := rng.randint(0, 60), i // 7, rng.choice([None, "x", "y"]), i % 7 if i < 50 else None, "same") for _ in range(45)]
    rows = {"mixed": sorted(set(rows), key=str), "repeated": rows + rows[:1], "one": rows[:1], "none": []}[kind]
    search = DependencySearch(spark.createDataFrame(rows, "e int, b int, c string, a int, d string"), cols, sample_rows)
    fds, keys = plain(rows, cols, 3)
    assert set(all_dependencies(search, 3)) == fds
    assert set(search.keys(3)) == keys


def test_twenty_columns_need_few_groupings(spark):
    rng = random.Random(5)
    cols = [f"k{i:02d}" for i in range(20)]
    rows = []
    for n in range(1200):
        row = [rng.randint(0, 30) for _ in cols]
        row[0], row[1], row[2] = n, row[3] * 2, (row[4] + row[5]) % 5
        rows.append(tuple(row))
    search = DependencySearch(spark.createDataFrame(rows, ", ".join(f"{c} int" for c in cols)), cols)
    found = all_dependencies(search, 2)
    assert {(("k04", "k05"), "k02"), (("k03",), "k01"), (("k01",), "k03")} <= set(found) and sum(len(x) == 1 for x, _ in found) == 19 + 2
    assert set(found) == plain(rows, cols, 2)[0]
    assert len(search.facts) < 30
