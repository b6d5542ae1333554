import random
from itertools import combinations

import pytest

from strata.operators import discovery
from strata.plans import integrity as plans
from strata.sources.tables import read_table


def brute_dependencies(rows, width):
    """Minimal dependencies by testing every set of columns."""
    def holds(x, y):
        seen = {}
        return all(seen.setdefault(tuple(r[i] for i in x), r[y]) == r[y] for r in rows)

    found = set()
    for y in range(width):
        minimal = []
        for size in range(width):
            for x in combinations([i for i in range(width) if i != y], size):
                if not any(set(m) <= set(x) for m in minimal) and holds(x, y):
                    minimal.append(x)
        found |= {(x, y, all(z in x or holds(x, z) for z in range(width))) for x in minimal}
    return found


@pytest.mark.parametrize("sample", [2000, 3])
def test_dependencies_equal_testing_every_set(spark, monkeypatch, sample):
    monkeypatch.setattr(discovery, "SAMPLE_ROWS", sample)
    rng = random.Random(sample)
    for size in (0, 1, 40):
        rows = []
        for _ in range(size):
            a, b, c = rng.randint(0, 5), rng.choice(["x", "y", None]), rng.randint(0, 3)
            rows.append((a, b, c, a * 2 if a < 5 else None, f"{a}{b}" if rng.random() < 0.9 else "z", 7))
        df = spark.createDataFrame(rows + rows[:3], "a int, b string, c long, d int, e string, f int")
        got = {(tuple(i for i in range(6) if mask >> i & 1), y, key) for mask, y, key in discovery.dependencies(df)}
        assert got == brute_dependencies(rows, 6)


def test_all_rows_of_a_large_table_are_not_grouped_for_sets_that_are_nearly_keys(spark, monkeypatch):
    monkeypatch.setattr(discovery, "SAMPLE_ROWS", 5)
    monkeypatch.setattr(discovery, "SIFTED_ROWS", 40)
    grouped, sizes = discovery._determined, {}

    def watched(codes, sets, one_in=1):
        if one_in == 1:
            sizes.update(dict.fromkeys(sets, codes.count()))
        return grouped(codes, sets, one_in)

    monkeypatch.setattr(discovery, "_determined", watched)
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 30), rng.randint(0, 9), i // 2, i // 2 * 3 if i != 77 else -1) for i in range(400)]
    df = spark.createDataFrame(rows + rows[:9], "a int, b int, c int, d int, e int")
    got = {(tuple(i for i in range(5) if mask >> i & 1), y, key) for mask, y, key in discovery.dependencies(df)}
    assert got == brute_dependencies(rows, 5)
    assert sizes[0b00001] == 18  # only the copies share their value of column a


def test_dependencies_of_the_story_table(spark, odd):
    rows = [tuple(r) for r in read_table(spark, odd, "submissions").collect()]
    names = read_table(spark, odd, "submissions").columns
    want = {(",".join(names[i] for i in x), names[y], key) for x, y, key in brute_dependencies(rows, len(names))}
    found = plans.dependency_discovery(spark, odd).where("table_name = 'submissions'").collect()
    assert {(r.determinant, r.dependent, r.is_key) for r in found} == want and len(found) == len(want)


def test_references_equal_intersections_of_value_sets(spark, odd):
    values = {}
    for name in plans.DOMAIN_TABLES:
        df = read_table(spark, odd, name)
        rows = df.collect()
        for c, kind in df.dtypes:
            if kind != "boolean":
                values[name, c] = {r[c] for r in rows} - {None}
    want = {(*a, *b, len(x), len(x & y)) for a, x in values.items() for b, y in values.items() if a != b and x & y}
    found = plans.reference_discovery(spark, odd).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
