"""Search for the dependencies and keys that hold on the rows of a table.

``X -> A`` holds when rows equal on ``X`` are equal on ``A``, and ``X`` is a key
when no two rows are equal on it; NULL equals NULL. The columns on which two
rows agree refute every candidate whose left side lies within them and whose
right side does not. Most candidates fall to the pairs of a small sample. Only
those that survive are checked, on all rows, and each check gives further
evidence, so the answer is exact while few column sets are ever grouped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: Rows whose pairs are compared before any column set is checked.
SAMPLE_ROWS = 500
#: Column sets checked in one job.
CHECKED_TOGETHER = 16


class Facts(NamedTuple):
    """What all rows say about a column set."""

    determined: frozenset[str]
    n_values: int
    unique: bool


class DependencySearch:
    """Dependencies and keys among ``cols`` over all rows of ``df``, repeats included."""

    def __init__(self, df: DataFrame, cols: Sequence[str], sample_rows: int = SAMPLE_ROWS):
        self.cols = sorted(cols)
        self.rows = materialize(df.select(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(self.cols)]), "searched")
        self.facts: dict[tuple[str, ...], Facts] = {}
        self.agreeing: set[frozenset[str]] = set()
        order = F.xxhash64(*self.rows.columns)
        self._compare([list(r) for r in self.rows.orderBy(order).limit(sample_rows).collect()])
        self._check([()])

    def _compare(self, rows: list[list[str | None]]) -> None:
        numbers: list[dict] = [{} for _ in self.cols]
        codes = np.array([[seen.setdefault(v, len(seen)) for seen, v in zip(numbers, row, strict=True)] for row in rows])
        for i in range(1, len(rows)):
            for same in np.unique(codes[:i] == codes[i], axis=0):
                self.agreeing.add(frozenset(c for c, equal in zip(self.cols, same, strict=True) if equal))

    def may_determine(self, lhs: Iterable[str], rhs: str) -> bool:
        """Whether no rows seen so far agree on ``lhs`` and differ on ``rhs``."""
        return not any(rhs not in same and same.issuperset(lhs) for same in self.agreeing)

    def may_be_key(self, cols: Iterable[str]) -> bool:
        """Whether no two rows seen so far agree on ``cols``."""
        return not any(same.issuperset(cols) for same in self.agreeing)

    def _check(self, sets: Sequence[tuple[str, ...]]) -> None:
        """Group all rows by each of some column sets, in one job.

        Within a group, columns with a single value are what its rows agree on.
        """
        names = self.rows.columns
        place = {c: n for c, n in zip(self.cols, names, strict=True)}
        entries = [F.struct(F.lit(i).alias("set"), F.array(*[F.col(place[c]) for c in s]).cast("array<string>").alias("values")) for i, s in enumerate(sets)]
        extremes = [f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max, F.count)]
        groups = self.rows.select("*", F.explode(F.array(*entries)).alias("e")).groupBy("e").agg(F.count("*").alias("n"), *extremes)
        single = lambda n: (F.col(f"count_{n}") == 0) | ((F.col(f"count_{n}") == F.col("n")) & (F.col(f"min_{n}") == F.col(f"max_{n}")))
        same = groups.select("e.set", "n", F.array(*[single(n) for n in names]).alias("same"))
        widest = F.struct(F.size(F.filter("same", lambda x: x)).alias("n_same"), "same")
        found = same.groupBy("set").agg(
            F.count("*").alias("n_values"), F.max("n").alias("most"), F.max(F.when(F.col("n") > 1, widest))["same"].alias("evidence"),
            F.array(*[F.bool_and(F.get("same", F.lit(i))) for i in range(len(names))]).alias("determined"),
        )
        by_set = {r["set"]: r for r in found.collect()}
        named = lambda flags: frozenset(c for c, flag in zip(self.cols, flags, strict=True) if flag)
        for i, s in enumerate(sets):
            row = by_set.get(i)  # an empty table has no groups, and every dependency holds on it
            self.facts[s] = Facts(named(row["determined"]), row["n_values"], row["most"] == 1) if row else Facts(frozenset(self.cols), 0, True)
            if row and row["evidence"]:
                self.agreeing.add(named(row["evidence"]))

    def _check_survivors(self, sets: list[tuple[str, ...]], open_still) -> None:
        """Check those sets for which ``open_still`` holds, asking again as evidence grows."""
        while sets := [s for s in sets if s not in self.facts and open_still(s)]:
            self._check(sets[:CHECKED_TOGETHER])

    def dependencies(self, max_lhs: int) -> Iterator[list[tuple[tuple[str, ...], str]]]:
        """Minimal dependencies that hold, as one list for each size of the left side from 1 to ``max_lhs``."""
        fixed = self.facts[()].determined
        holding: dict[str, list[frozenset[str]]] = {c: [] for c in self.cols if c not in fixed}
        for size in range(1, max_lhs + 1):
            wanted = {s: [a for a, known in holding.items() if a not in s and not any(k.issubset(s) for k in known)] for s in combinations(self.cols, size)}
            self._check_survivors([s for s, rhs in wanted.items() if rhs], lambda s: any(self.may_determine(s, a) for a in wanted[s]))
            found = [(s, a) for s, rhs in wanted.items() if s in self.facts for a in rhs if a in self.facts[s].determined]
            for s, a in found:
                holding[a].append(frozenset(s))
            yield found

    def keys(self, max_size: int) -> Iterator[tuple[tuple[str, ...], bool]]:
        """Column sets of 1 to ``max_size`` columns without equal rows, and whether no part of one is such a set."""
        minimal: list[frozenset[str]] = []
        for size in range(1, max_size + 1):
            sets = list(combinations(self.cols, size))
            implied = {s for s in sets if any(k.issubset(s) for k in minimal)}
            self._check_survivors([s for s in sets if s not in implied], self.may_be_key)
            new = [s for s in sets if s not in implied and s in self.facts and self.facts[s].unique]
            minimal += map(frozenset, new)
            yield from ((s, s not in implied) for s in sets if s in implied or s in new)


def all_dependencies(search: DependencySearch, max_lhs: int) -> list[tuple[tuple[str, ...], str]]:
    return reduce(list.__add__, search.dependencies(max_lhs), [])
