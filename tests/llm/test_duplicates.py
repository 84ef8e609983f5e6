"""Exact copies, near copies and repeated lines against results worked out by hand."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from daymart.llm.exact import exact_copies
from daymart.llm.jaccard import most_shared, ngram_jaccard_groups, part_sizes
from daymart.llm.lines import ANYWHERE, MARKS, edit_distances, line_marks, lines_that_meet, missing_links, nearest_lines, packed_by_part, pairs_or_sets, placed_nodes, with_partners, without_repeated_lines

WORDS = [f"word{i}" for i in range(300)]


def test_longest_then_smallest_exact_copy_stays(documents):
    docs = documents(["a b", "ab", " a  b", None, "", " \t", "é"])
    rows = {r["doc_id"]: r for r in exact_copies(docs).collect()}
    assert {i: r["keep_id"] for i, r in rows.items()} == {0: 2, 1: 2, 2: 2, 3: 5, 4: 5, 5: 5, 6: 6}
    assert rows[2]["group_size"] == 4 and rows[6]["text_sha256"] == hashlib.sha256("é".encode()).hexdigest()


@pytest.mark.parametrize("complete", [True, False])
def test_copies_from_many_runs_meet_in_the_last_round(spark, monkeypatch, complete):
    draw = random.Random(6)
    texts = [" " * draw.randrange(4) + "abcdefg"[: draw.randrange(8)] for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(300)
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(text.strip(), []).append((-len(text), i))
    if not complete:  # without the last round, runs 0-255 and 256-299 haven't met
        monkeypatch.setattr("daymart.llm.exact.range", lambda n: range(n - 1), raising=False)
    found = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_copies(rows).collect()}
    expected = {(i, min(same[t.strip()])[1], len(same[t.strip()])) for i, t in enumerate(texts)}
    assert (found == expected) == complete


def test_groups_equal_all_pairs_compared(documents):
    draw = random.Random(3)
    base = [draw.choice(WORDS) for _ in range(60)]
    texts: list = [" ".join(base), None, "", "one two", "One  two", "one"]
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(60)] = draw.choice(WORDS)
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = ngram_jaccard_groups(documents(texts), shingle_words=3, percent=80).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(s), group[i]) for i, s in enumerate(sets)}


def test_part_sizes_never_rule_out_shared_shingles():
    draw = np.random.default_rng(5)
    for n, m, both in ((1, 1, 1), (2, 9, 1), (40, 50, 0), (500, 530, 480), (3000, 900, 900)):
        made = draw.permutation(np.unique(draw.integers(0, 2**64, size=n + m, dtype=np.uint64)))
        a, b = part_sizes(made[:n]), part_sizes(made[n - both : n - both + m])
        assert both <= most_shared(a, b) <= min(n, m)
        assert most_shared(a, a) == n


def test_one_occurrence_of_a_line_stays(documents):
    line = " ".join(WORDS[:40])
    near = line.replace("word7 ", "other ")
    docs = documents([f"first\n{line}\n\nlast", f"{line.upper()}\nown words here", near, None, "", "first"])
    rows = {(r["doc_id"], r["text"], r["removed_lines"]) for r in without_repeated_lines(docs).collect()}
    exact = {(0, f"first\n{line}\n\nlast", 0), (1, "own words here", 1), (2, "", 1), (3, None, 0), (4, "", 0), (5, "", 1), (None, "a b c d e f", 0)}
    assert exact <= rows and len(rows) == 7


def test_lines_of_a_table_with_underscored_columns(spark):
    docs = spark.createDataFrame([(1, "a b\nc", "x"), (2, "A  b", "y")], "doc_id long, text string, _gone string")
    assert {tuple(r) for r in without_repeated_lines(docs).collect()} == {(1, "a b\nc", "x", 0), (2, "", "y", 1)}


def edit_distance(x: list[str], y: list[str]) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_repeated_lines_equal_all_pairs_compared(documents):
    draw = random.Random(4)
    lines = []
    for size in (5, 6, 9, 10, 14, 20, 32, 45) * 3:
        base = [draw.choice(WORDS) for _ in range(size)]
        lines.append(base)
        for _ in range(4):
            copy = list(base)
            for k in range(draw.randrange(size // 5 + 2)):
                at = (5 * k + 2) % len(copy)
                copy[at : at + draw.choice((0, 1, 1, 1))] = draw.choice(([], ["new"], ["new"]))
            lines.append(copy)
    group = list(range(len(lines)))
    links = [(a, b) for b, y in enumerate(lines) for a, x in enumerate(lines[:b]) if x == y or min(len(x), len(y)) >= 5 and 5 * edit_distance(x, y) <= max(len(x), len(y))]
    for _ in lines:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = without_repeated_lines(documents([" ".join(line) for line in lines])).where("removed_lines > 0").collect()
    assert {r["doc_id"] for r in found} == {i for i, first in enumerate(group) if i != first}


def part_of(keys: list[int], nodes: list[int]) -> pa.Table:
    return pa.Table.from_batches([packed_by_part(np.array(keys, np.uint64), np.array(nodes, np.uint64), 1)])


def test_lines_meet_once_however_many_keys_they_share():
    found = lines_that_meet(part_of([1, 2, 1, 2, 3, 3, 3, 4, 5, 5], [7, 7, 8, 8, 7, 8, 9, 9, 6, 6])).to_pylist()
    sets: dict[int, set[int]] = {}
    for r in found:
        sets.setdefault(r["key"], set()).add(r["node"])
    assert len(found) == 5 and sorted(map(sorted, sets.values())) == [[7, 8], [7, 8, 9]]


def test_lines_without_a_possible_partner_are_left_out(monkeypatch):
    draw = np.random.default_rng(2)
    lines = [draw.integers(0, 2**64, size=100, dtype=np.uint64) for _ in range(3)]
    lines.append(np.concatenate([lines[0][:80], lines[1][:20]]))  # a fifth of the words replaced
    marks = line_marks(np.concatenate(lines), np.arange(0, 401, 100))
    columns = {"key": [5] * 4, "node": [-3, 1, 2, 3], "n": [100] * 4} | {c: m.view(np.int64) for c, m in zip(MARKS, marks, strict=True)}
    assert with_partners(pa.table(columns), 0.8).column("node").to_pylist() == [-3, 3]
    monkeypatch.setattr("daymart.llm.lines.SEARCHED", 3)
    assert with_partners(pa.table(columns), 0.8).num_rows == 4


def test_lines_with_a_shared_key_far_from_its_place_are_left_out():
    nodes = placed_nodes(np.array([7, 8, 9], np.uint64), np.array([20, 21, 20]), np.array([2, 3, 15]))
    assert lines_that_meet(part_of([1, 1, 1], nodes)).column("node").to_pylist() == [7, 8]
    nodes = placed_nodes(np.array([7, 9], np.uint64), np.array([20, 20]), np.array([2, ANYWHERE]))
    assert lines_that_meet(part_of([1, 1], nodes)).column("node").to_pylist() == [7, 9]


def test_lines_that_may_be_similar_are_listed_as_pairs(monkeypatch):
    line = np.random.default_rng(2).integers(0, 2**64, size=100, dtype=np.uint64)
    marks = line_marks(np.concatenate([line, line]), np.arange(0, 201, 100))
    columns = {"key": [5, 5, 6, 6], "node": [3, -3] * 2, "n": [100] * 4} | {c: np.tile(m.view(np.int64), 2) for c, m in zip(MARKS, marks, strict=True)}
    found = pairs_or_sets(pa.table(columns), 0.8)
    assert list(zip(found.column("node").to_pylist(), found.column("other").to_pylist(), strict=True)) == [(-3, 3)]
    monkeypatch.setattr("daymart.llm.lines.LISTED", 0)
    found = pairs_or_sets(pa.table(columns), 0.8)
    assert found.column("node").to_pylist() == [-3, 3] * 2 and found.column("other").null_count == 4


def test_large_groups_of_similar_lines_take_one_pair_a_line():
    line = np.random.default_rng(2).integers(0, 2**64, size=100, dtype=np.uint64)
    marks = line_marks(np.tile(line, 300), np.arange(0, 30001, 100))
    columns = {"key": [5] * 300, "node": list(range(300)), "n": [100] * 300} | {c: m.view(np.int64) for c, m in zip(MARKS, marks, strict=True)}
    found = nearest_lines(pa.table(columns), 0.8)
    assert found.num_rows == 300 and found.column("other").null_count == 1
    linked = pairs_or_sets(pa.table(columns | {"component": [0] * 299 + [299]}), 0.8)
    assert set(zip(linked.column("node").to_pylist(), linked.column("other").to_pylist(), strict=True)) == {(i, 299) for i in range(299)}


@pytest.mark.parametrize("searched", [1024, 10])
def test_groups_of_similar_lines_are_joined_by_one_link_each(monkeypatch, searched):
    monkeypatch.setattr("daymart.llm.lines.SEARCHED", searched)
    draw = np.random.default_rng(2)
    lines = [np.arange(100) + 0x10000] * 300
    lines[299] = np.append(lines[0][:80], draw.integers(0x20000, 0x30000, 20))  # a fifth of the words replaced
    lines.append(np.append(lines[0][:79], draw.integers(0x20000, 0x30000, 21)))
    marks = line_marks(np.concatenate(lines).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.arange(0, 30101, 100))
    columns = {"node": range(301), "component": [0] * 150 + [150] * 149 + [299, 300], "n": [100] * 301, "keys": [[5, 6]] * 301}
    columns |= {c: m.view(np.int64) for c, m in zip(MARKS, marks, strict=True)}
    found = missing_links(pa.table(columns | {"line": ["".join(map(chr, x)) for x in lines]}), 0.8).to_pylist()
    assert len(found) == 2 and all(r["b"] != 300 and r["a"] != 300 for r in found)


def test_edit_distances_equal_one_pair_at_a_time():
    draw = random.Random(5)
    a, b = ([[draw.randrange(4) for _ in range(draw.randrange(1, 12))] for _ in range(200)] for _ in range(2))
    found = edit_distances([np.array(x) for x in a], [np.array(x) for x in b])
    assert found.tolist() == [edit_distance(x, y) for x, y in zip(a, b, strict=True)]


def test_empty_tables(documents):
    none = documents(["x"]).limit(0)
    assert exact_copies(none).count() == ngram_jaccard_groups(none).count() == without_repeated_lines(none).count() == 0
