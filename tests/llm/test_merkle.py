"""The manifest against trees built in plain Python."""

import hashlib
import zlib

import pytest

from panelcast.llm import merkle

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """All levels of a tree, leaves first."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def steps(levels, at):
    """Siblings before and after the node on each level."""
    for level in levels[:-1]:
        first = at - at % 16
        yield level[first:at], level[at + 1:first + 16]
        at //= 16


def plain_manifest(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sources[s]]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    for number, s in enumerate(names):
        for at, row in enumerate(sources[s]):
            path = [*steps(trees[s], at), *steps(top, number)]
            own = leaf(row)
            altered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]) if altered else row[4]
            fold = leaf((*row[:4], lower))
            for before, after in path:
                fold = h(*before, fold, *after)
            yield (row[0], own, trees[s][-1][0], top[-1][0], h(*(d for b, a in path for d in (*b, *a))), fold, fold == top[-1][0])


def check(spark, rows):
    table = spark.createDataFrame([(*r, "not hashed") for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in merkle.manifest(table).collect()]
    assert sorted(got, key=str) == sorted(plain_manifest(rows), key=str)
    return got


def test_equals_trees_built_in_python(spark):
    rows = [(k, "web", "en", k, f"Text {k} É") for k in range(-20, 280)]
    rows += [(k, f"site{k % 18}", None, None, "ab" if k % 2 else None) for k in range(300, 335)]
    rows += [(400, None, "de", 0, ""), (None, None, "de", 3, "A b"), (400, None, "de", 0, ""), (401, "", "x", 1, "Long " * 50_000)]
    got = check(spark, rows)
    assert {r[6] for r in got} == {True, False}


@pytest.mark.parametrize("n", [1, 16, 17])
def test_small_trees(spark, n):
    check(spark, [(k, "a", "en", 1, "x") for k in range(n)])


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
