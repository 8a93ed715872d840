"""Moved rows against trying every choice of rows that stay.  All lists are made up for the tests."""

import random
from itertools import combinations

import pytest

from quire.operators import moves


def fewest_moved(before, after):
    shared = [k for k in before if before.count(k) == after.count(k) == 1]
    place = {k: after.index(k) for k in shared}
    for n in range(len(shared), -1, -1):  # choices come earliest first
        for stay in combinations(shared, n):
            if all(place[a] < place[b] for a, b in zip(stay, stay[1:])):
                return {k for k in shared if k not in stay}


def test_the_rows_that_stay_are_most_and_earliest():
    rng = random.Random(2)
    for n in range(9):
        for _ in range(60):
            after = rng.sample(range(n), n)
            kept = moves.staying([after.index(k) + 1 for k in range(n)], [1] * n)
            assert set(range(n)) - set(kept) == fewest_moved(list(range(n)), after)


@pytest.mark.parametrize("after", [
    [1, 2, 3, 4, 5, 6, 7, 8, 9, 10], [2, 3, 4, 5, 6, 7, 8, 9, 10, 1], [10, 1, 2, 3, 4, 5, 6, 7, 8, 9],
    [1, 2, 4, 3, 5, 6, 7, 8, 10, 9], [6, 7, 8, 9, 10, 1, 2, 3, 4, 5], [3, 99, 1, 2, 6, 6, 10, 4, 98, 5, 7], []])
def test_fewest_moves(spark, after):
    def listed(keys):
        rows = [(k, 10 * i, i) for i, k in enumerate(keys)] + [(None, 5, 99)]
        return spark.createDataFrame(rows, "entry_id bigint, position bigint, line_id bigint")

    before = list(range(1, 11))
    for part in (3, moves.PART):
        found = moves.moved_rows(listed(before), listed(after), "entry_id", ["position", "line_id"], part).collect()
        assert {r.entry_id for r in found} == fewest_moved(before, after)
        assert all((r.before_position, r.after_position) == (10 * before.index(r.entry_id), 10 * after.index(r.entry_id)) for r in found)
