"""Lines that repeat across documents, exactly or nearly: one occurrence of each stays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.cells import count_cells, flag_cells
from daymart.llm.components import connected_components
from daymart.llm.words import Words, find_words, mix, slices
from daymart.sinks.staging import materialize

CELLS = 1 << 22
MARKS = ("mark0", "mark1", "mark2", "mark3")
#: Sets of up to so many lines are searched for lines that can't be similar to any other.
SEARCHED = 1024
#: Pairs for each line of a set that are few enough to list.
LISTED = 128
#: In larger sets than `SEARCHED`, the nearest line is looked for among so many lines of about its length.
NEIGHBOURS = 64
#: Cells for the frequencies of words.
FREQUENCIES = 1 << 20
#: Words of lines for each part of the word pairs, which bounds the memory of the task that gets it.
PART_WORDS = 5_000_000
#: What is sent of a line with each word pair: its number of words and the pair's place, 12 bits
#: each, then the lower 40 bits of its hash.
NODE_BITS = 40
NODE_MASK = (1 << NODE_BITS) - 1
#: The place of a pair that occurs several times in its line, and the most words told apart.
ANYWHERE = 4095


def line_words(words: Words) -> np.ndarray:
    """The first word of every line, blank ones included, over all texts and the end; lines
    are what line feeds separate, so that a text has one more than it has line feeds."""
    feeds = np.flatnonzero(words.data == 10)
    begins = np.sort(np.concatenate([words.offsets[:-1], feeds + 1]), kind="stable")
    return np.append(np.searchsorted(words.starts, begins), len(words.starts))


def line_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each line that has words: a hash of its words in order."""
    n = np.diff(first)
    full = first[:-1][n > 0]
    if not len(full):
        return np.zeros(0, np.uint64)
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(full, n[n > 0]).astype(np.uint64)
    return np.add.reduceat(mix(hashes + place), full)


def line_marks(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """For each line that has words: 256 bits, in four numbers, of which each word flips one, so
    that an edited word changes two at most."""
    full = first[:-1][np.diff(first) > 0]
    if not len(full):
        return [np.zeros(0, np.uint64)] * len(MARKS)
    bit, number = np.uint64(1) << ((hashes >> np.uint64(56)) & np.uint64(63)), hashes >> np.uint64(62)
    return [np.bitwise_xor.reduceat(np.where(number == k, bit, np.uint64(0)), full) for k in range(len(MARKS))]


def pair_keys(hashes: np.ndarray) -> np.ndarray:
    """64 bits for each word and the next one; the last word is paired with the first."""
    return mix(hashes + np.append(hashes[1:], hashes[:1]) * np.uint64(3))


def most_edits(words: np.ndarray, similarity: float) -> np.ndarray:
    return np.floor(words * (1 - similarity) + 1e-9).astype(np.int64)


def pairs_needed(most: int, similarity: float) -> np.ndarray:
    """For lines of 0 to ``most`` words: how many of a line's rarest word pairs are sure to have
    one in common with those of any similar line. An edit breaks two pairs at most, so similar
    lines share all pairs of the longer one but two for each edit."""
    words = np.arange(most + 20)
    shared = words - 1 - 2 * most_edits(words, similarity)
    return (words - np.minimum.accumulate(shared[::-1])[::-1])[: most + 1]


def rarest_pairs(hashes: np.ndarray, begin: np.ndarray, n: np.ndarray, frequency: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that `pairs_needed` asks for, of lines with ``n`` words from ``begin``: the
    line's number, the pair's key and its place in the line, or `ANYWHERE`. Any fixed order of pairs would do; with pairs of rare words
    first, few lines meet that are not similar."""
    size = np.maximum(n - 1, 0)
    before = np.repeat(np.cumsum(size) - size, size)
    place = np.arange(len(before)) - before
    line = np.repeat(np.arange(len(n)), size)
    at = np.repeat(begin, size) + place
    keys = pair_keys(hashes)[at]
    each = np.log(frequency[hashes % len(frequency)] + 1)
    common = np.minimum((each[at] + each[at + 1]) * 24, 2047).astype(np.uint64)
    # One number to sort by: the line, how common the pair is, and half of its key.
    order = np.argsort((line.astype(np.uint64) << np.uint64(43)) | (common << np.uint64(32)) | (keys >> np.uint64(32)))
    keys = keys[order]
    new = (place == 0) | (keys != np.append(keys[:1], keys[:-1])[: len(keys)])
    chosen = new & (place < np.repeat(pairs_needed(int(n.max(initial=0)), similarity)[n], size))
    again = np.append(~new[1:], False)[: len(keys)]
    spot = np.where(again, ANYWHERE, np.minimum(place[order], ANYWHERE))
    return line[chosen], keys[chosen], spot[chosen]


def placed_nodes(nodes: np.ndarray, n: np.ndarray, spot: np.ndarray) -> np.ndarray:
    """Lines with their numbers of words and the places of a pair, see `NODE_BITS`. In longer lines than
    fit, pairs may be anywhere."""
    spot = np.where(n < ANYWHERE, spot, ANYWHERE).astype(np.uint64)
    size = np.minimum(n, ANYWHERE).astype(np.uint64)
    return (size << np.uint64(52)) | (spot << np.uint64(NODE_BITS)) | (nodes & np.uint64(NODE_MASK))


def packed_by_part(keys: np.ndarray, nodes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Keys and their lines dealt into parts by the keys' upper halves: a row for each part, with the
    keys' lower halves and the lines as bytes."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    names, first = np.unique(part[order], return_index=True)
    ends = np.append(first, len(order))[1:]
    low, nodes = keys.astype(np.uint32)[order], nodes[order]
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()) for x in (low, nodes)]
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), *packed], ["part", "keys", "nodes"])


def set_bounds(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys begins, and its length."""
    first = np.flatnonzero(np.append(key[:1] == key[:1], key[1:] != key[:-1]))
    return first, np.diff(np.append(first, len(key)))


def near_in_size(first: np.ndarray, size: np.ndarray, n: np.ndarray, similarity: float, searched: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The pairs of rows in the sets ``searched`` whose numbers of words allow them to be similar,
    and the edits allowed. The rows of a set are ordered by ``n``; close ones come first."""
    left = np.repeat(first + size, size) - np.arange(len(n))
    at, step = np.flatnonzero(np.repeat(searched, size)), 1
    while len(at := at[left[at] > step]):
        most = most_edits(n[at + step], similarity)
        close = n[at + step] - n[at] <= most  # if not, the rows after it are longer still
        at = at[close]
        yield at, at + step, most[close]
        step += 1


def lines_that_meet(part: pa.Table, similarity: float = 0.8) -> pa.Table:
    """The sets of different lines that have a key in common, each set once however many keys its
    lines share: ``key`` names the set. Lines in which the key stands too far from its place in every
    other line are left out, as similar lines share a key whose places differ by edits only."""
    keys, nodes = (np.frombuffer(b"".join(part.column(c).to_pylist()), t) for c, t in (("keys", np.uint32), ("nodes", np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]  # most keys occur once
    keys, nodes = keys[order], nodes[order]
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[new], nodes[new]
    first, size = set_bounds(keys)
    n, spot = (nodes >> np.uint64(52)).astype(np.int64), (nodes >> np.uint64(NODE_BITS)).astype(np.int64) & ANYWHERE
    kept = np.repeat(size > SEARCHED, size)
    for a, b, most in near_in_size(first, size, n, similarity, size <= SEARCHED):
        before, words = np.abs(spot[a] - spot[b]), np.abs((n[a] - spot[a]) - (n[b] - spot[b]))
        near = (before + words <= most) | (spot[a] == ANYWHERE) | (spot[b] == ANYWHERE)
        kept[a[near]] = kept[b[near]] = True
    keys, nodes = keys[kept], nodes[kept] & np.uint64(NODE_MASK)
    first, size = set_bounds(keys)
    names = np.add.reduceat(mix(nodes), first) if len(first) else nodes
    chosen = np.zeros(len(first), bool)
    chosen[np.unique(names, return_index=True)[1]] = True
    found = np.repeat(names[chosen], size[chosen]), nodes[np.repeat(chosen, size)]
    return pa.table([x.view(np.int64) for x in found], ["key", "node"])


def bits_apart(marks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return sum(np.bitwise_count(m[a] ^ m[b]).astype(np.int64) for m in marks)


def mark_columns(part: pa.Table) -> list[np.ndarray]:
    return [part.column(c).to_numpy().view(np.uint64) for c in MARKS]


def similar_marks(part: pa.Table, similarity: float, largest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows, in sets of up to ``largest``, that may be similar by their lengths and marks.
    Rows of the same ``component``, if there is such a column, are known to be linked."""
    marks = mark_columns(part)
    group = part.column("component").to_numpy() if "component" in part.column_names else None
    first, size = set_bounds(part.column("key").to_numpy())
    for a, b, most in near_in_size(first, size, part.column("n").to_numpy(), similarity, size <= largest):
        if group is not None:
            apart = group[a] != group[b]
            a, b, most = a[apart], b[apart], most[apart]
        close = bits_apart(marks, a, b) <= 2 * most
        yield a[close], b[close]


def ordered_sets(part: pa.Table) -> pa.Table:
    """The rows by set, number of words and line; repeated ones are left out."""
    key, node, n = (part.column(c).to_numpy() for c in ("key", "node", "n"))
    order = np.lexsort((node, n, key))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(key[order]) != 0) | (np.diff(node[order]) != 0)
    return part.take(order[new]).combine_chunks()


def nearest_lines(part: pa.Table, similarity: float) -> pa.Table:
    """For each line of a set that may be similar to another one of it: the ``other`` line before it,
    by number of words, with the fewest bits ``apart``. Lines of large sets all stay, and their nearest
    line is looked for among `NEIGHBOURS` only."""
    part = ordered_sets(part)
    key, node, n = (part.column(c).to_numpy() for c in ("key", "node", "n"))
    marks = mark_columns(part)
    first, size = set_bounds(key)
    large = size > SEARCHED
    kept = np.repeat(large, size)
    least, other = np.full(len(key), 1 << 10), np.zeros(len(key), np.int64)
    for pairs in (near_in_size(first, size, n, similarity, ~large), islice(near_in_size(first, size, n, similarity, large), NEIGHBOURS)):
        for a, b, most in pairs:
            bits = bits_apart(marks, a, b)
            close = bits <= 2 * most
            a, b, bits = a[close], b[close], bits[close]
            kept[a] = kept[b] = True
            nearer = bits < least[b]
            least[b[nearer]], other[b[nearer]] = bits[nearer], node[a[nearer]]
    none = least[kept] == 1 << 10
    return pa.table({"key": key[kept], "node": node[kept], "other": pa.array(other[kept], mask=none), "apart": pa.array(least[kept], mask=none)})


def with_partners(part: pa.Table, similarity: float) -> pa.Table:
    """The lines that may be similar to another one of their set, by their lengths and marks; of
    large sets, all lines. Repeated rows are left out."""
    part = ordered_sets(part)
    _, size = set_bounds(part.column("key").to_numpy())
    kept = np.repeat(size > SEARCHED, size)
    for a, b in similar_marks(part, similarity, SEARCHED):
        kept[a] = kept[b] = True
    return part.filter(pa.array(kept))


def pairs_or_sets(part: pa.Table, similarity: float) -> pa.Table:
    """What may be similar: each pair of lines once, as ``node`` and ``other``, but the lines of sets
    with more than `LISTED` pairs for each line as they are, without ``other``."""
    part = with_partners(part, similarity).select(["node", "n", *MARKS, "key", *[c for c in part.column_names if c == "component"]]).combine_chunks()
    _, size = set_bounds(part.column("key").to_numpy())
    owner = np.repeat(np.arange(len(size)), size)
    count = np.zeros(len(size), np.int64)
    for a, _ in similar_marks(part, similarity, SEARCHED):
        np.add.at(count, owner[a], 1)
    many = ((size > SEARCHED) | (count > LISTED * size))[owner]
    pairs = [np.zeros((0, 2), np.int64)]
    few = part.filter(pa.array(~many)).combine_chunks()
    node = few.column("node").to_numpy()
    for a, b in similar_marks(few, similarity, SEARCHED):
        pairs.append(np.sort(np.stack([node[a], node[b]], 1), axis=1))
    a, b = np.concatenate(pairs).T
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.append(a[:1] == a[:1], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
    large = part.filter(pa.array(many)).select(["node", "n", *MARKS, "key"])
    large = large.append_column("other", pa.nulls(len(large), pa.int64()))
    listed = {c: pa.nulls(int(new.sum()), pa.int64()) for c in large.column_names} | {"node": a[new], "other": b[new]}
    return pa.concat_tables([large, pa.table(listed)])


def edit_distances(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """For each pair of lines, given as numbers of words: how many words must be replaced, added or left out."""
    n, m = (np.array([len(x) for x in lines], np.int64) for lines in (a, b))
    x, y = np.full((len(a), n.max(initial=0)), -1, np.int64), np.full((len(b), m.max(initial=0)), -2, np.int64)
    for i, (left, right) in enumerate(zip(a, b, strict=True)):
        x[i, : len(left)], y[i, : len(right)] = left, right
    place = np.arange(y.shape[1] + 1, dtype=np.int32)
    row = np.tile(place, (len(a), 1))
    out = m.copy()
    for i in range(x.shape[1]):
        after = np.empty_like(row)
        after[:, 0] = i + 1
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (y != x[:, i : i + 1]), out=after[:, 1:])
        row = np.minimum.accumulate(after - place, axis=1) + place  # words added one after another
        done = np.flatnonzero(n == i + 1)
        out[done] = row[done, m[done]]
    return out


class Groups:
    """Lines, each with its words and its group, that are joined as links between them are found."""

    def __init__(self, component: np.ndarray, lines: list[np.ndarray], similarity: float):
        self.group = np.unique(component, return_inverse=True)[1]
        self.lines, self.similarity = lines, similarity
        self.n = np.array([len(x) for x in lines], np.int64)
        self.first = np.append(0, np.cumsum(self.n))
        owner, words = np.repeat(np.arange(len(lines)), self.n), np.concatenate([np.zeros(0, np.uint32), *lines]).astype(np.uint64)
        words = np.sort((owner.astype(np.uint64) << np.uint64(32)) | words)
        begin, size = set_bounds(words)
        again = (np.arange(len(words)) - np.repeat(begin, size)).astype(np.uint64)
        # A cell for each word and how often it stood in the line before; lines that share cells by chance only seem closer.
        self.cells = (mix((words & np.uint64(0xFFFFFFFF)) + (again << np.uint64(32))) % np.uint64(CELLS)).astype(np.int64)
        self.flags = np.zeros(CELLS, bool)
        self.links: list[tuple[int, int]] = []

    def enough_shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs have enough words in common, in any order, to be similar. ``a`` is sorted."""
        shared = np.zeros(len(a), np.int64)
        first, size = set_bounds(a)
        for at, count in zip(first, size, strict=True):
            own = self.cells[self.first[a[at]] : self.first[a[at] + 1]]
            self.flags[own] = True
            for low in range(at, at + count, 4096):
                other = b[low : min(low + 4096, at + count)]
                ends = np.cumsum(self.n[other])
                where = np.arange(ends[-1]) + np.repeat(self.first[other] - ends + self.n[other], self.n[other])
                shared[low : low + len(other)] = np.add.reduceat(self.flags[self.cells[where]], ends - self.n[other], dtype=np.int64)
            self.flags[own] = False
        longer = np.maximum(self.n[a], self.n[b])
        return longer - shared <= most_edits(longer, self.similarity)

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of similar lines among the pairs. Of the pairs between two groups a few are
        tried first, as one link is enough."""
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[self.group[a] != self.group[b]], axis=0)
        a, b = pairs[self.enough_shared(*pairs.T)].T if len(pairs) else pairs.T
        tries = 1
        while len(a):
            x, y = self.group[a], self.group[b]
            order = np.lexsort((np.maximum(x, y), np.minimum(x, y)))
            a, b = a[order], b[order]
            _, size = set_bounds(np.minimum(x, y)[order] * len(self.n) + np.maximum(x, y)[order])
            now = np.arange(len(a)) - np.repeat(np.cumsum(size) - size, size) < tries
            self.verify(a[now], b[now])
            a, b = a[~now], b[~now]
            apart = self.group[a] != self.group[b]
            a, b, tries = a[apart], b[apart], 2 * tries

    def verify(self, a: np.ndarray, b: np.ndarray) -> None:
        longer = np.maximum(self.n[a], self.n[b])
        order = np.argsort(longer, kind="stable")
        at = 0
        while at < len(order):
            width = longer[order[min(at + 255, len(order) - 1)]]
            now = order[at : at + max(1, min(256, (1 << 18) // int(width)))]
            at += len(now)
            edits = edit_distances([self.lines[i] for i in a[now]], [self.lines[i] for i in b[now]])
            for i in now[edits <= most_edits(longer[now], self.similarity)]:
                x, y = self.group[a[i]], self.group[b[i]]
                if x != y:
                    self.group[self.group == y] = x
                    self.links.append((a[i], b[i]))


def missing_links(part: pa.Table, similarity: float) -> pa.Table:
    """Links ``a`` and ``b`` that join the groups of similar lines, fewer than there are lines. A row is a
    line with the ``keys`` of its sets, its ``component``, length, marks and words, see `repeated_lines`."""
    node = part.column("node").to_numpy()
    lines = [np.frombuffer(x.encode("utf-32-le"), np.uint32) for x in part.column("line").to_pylist()]
    groups = Groups(part.column("component").to_numpy(), lines, similarity)
    keys = part.column("keys").combine_chunks()
    row = np.repeat(np.arange(len(node)), keys.value_lengths().to_numpy())
    rows = part.select(["n", *MARKS, "component"]).take(row).append_column("key", keys.flatten()).append_column("node", pa.array(row))
    found = pairs_or_sets(rows, similarity)
    listed = found.filter(found.column("other").is_valid())
    groups.compare(listed.column("node").to_numpy(), listed.column("other").to_numpy())
    large = ordered_sets(found.filter(found.column("other").is_null()))
    at, marks = large.column("node").to_numpy(), mark_columns(large)
    first, size = set_bounds(large.column("key").to_numpy())
    waiting, count = [], 0
    for a, b, most in near_in_size(first, size, large.column("n").to_numpy(), similarity, size > 0):
        apart = groups.group[at[a]] != groups.group[at[b]]
        a, b, most = a[apart], b[apart], most[apart]
        close = bits_apart(marks, a, b) <= 2 * most
        waiting.append((at[a[close]], at[b[close]]))
        count += int(close.sum())
        if count > 1 << 16:
            groups.compare(*map(np.concatenate, zip(*waiting, strict=True)))
            waiting, count = [], 0
    if waiting:
        groups.compare(*map(np.concatenate, zip(*waiting, strict=True)))
    links = node[np.array(groups.links, np.int64).reshape(-1, 2)]
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 5) -> DataFrame:
    """Find the lines that nearly repeat another one.

    ``docs`` has ``id`` and ``text``. Lines are compared without regard to case and spacing;
    blank ones are left alone. Equal lines are linked whatever their length; of those with at
    least ``least_words`` words, also two of which one becomes the other by replacing, adding or
    leaving out at most 1 - ``similarity`` of the longer one's words; all such lines are found.
    Of each connected group the occurrence with the smallest id, then line number, stays. Returns ``id`` and ``line`` (from 0) of every other
    occurrence, once even if rows repeat. Rows without an id are not looked at.
    """
    if (pairs_needed(1000, similarity)[least_words:] >= np.arange(least_words, 1001)).any():
        raise ValueError(f"lines of {least_words} words can be {similarity} similar without a word pair in common")
    spark = docs.sparkSession
    docs = docs.where("id is not null").select(F.col("id").cast("long").alias("id"), "text")

    def describe(batches):
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            first = line_words(words)
            n = np.diff(first)
            hashes = words.hashes()
            lines = np.add.reduceat(words.data == 10, np.minimum(words.offsets[:-1], max(len(words.data) - 1, 0)), dtype=np.int64) if len(words.data) else np.zeros(len(batch), np.int64)
            lines = np.where(np.diff(words.offsets) > 0, lines, 0) + 1
            line = np.arange(len(n)) - np.repeat(np.cumsum(lines) - lines, lines)
            ids = np.repeat(np.array(batch.column("id"), np.int64), lines)
            keep = n > 0
            columns = ids[keep], line[keep], line_hashes(hashes, first).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "line", "node"])

    frequency = count_cells(docs.select("text"), FREQUENCIES, lambda batch: (find_words(batch.column("text")).hashes() % FREQUENCIES).astype(np.int64))
    parts = 1 + int(frequency.sum()) // PART_WORDS
    frequency = spark.sparkContext.broadcast(frequency)

    def rarest(batches):
        sent = np.zeros(0, np.uint64)  # a task sends equal lines once
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            first = line_words(words)
            hashes = words.hashes()
            exact, own = np.unique(line_hashes(hashes, first), return_index=True)
            new = ~np.isin(exact, sent, assume_unique=True)
            exact, own = exact[new], own[new]
            sent = np.concatenate([sent, exact])
            n = np.diff(first)
            begin, n = first[:-1][n > 0][own], n[n > 0][own]
            long = n >= least_words
            line, keys, spot = rarest_pairs(hashes, begin[long], n[long], frequency.value, similarity)
            yield packed_by_part(keys, placed_nodes(exact[long][line], n[long][line], spot), parts)

    keyed = docs.select("text").mapInArrow(rarest, "part long, keys binary, nodes binary")
    shared = keyed.groupBy("part").applyInArrow(lambda part: lines_that_meet(part, similarity), "key long, node long")
    shared = materialize(shared.withColumnRenamed("node", "short"))
    short = F.col("node").bitwiseAND(F.lit(NODE_MASK)).alias("short")

    def edits(a: str | Column, b: str | Column) -> Column:
        return F.floor(F.greatest(a, b) * (1 - similarity) + 1e-9).cast("int")

    def marked(shorts: DataFrame, spelled: bool) -> DataFrame:
        """The different lines that may be among ``shorts``, with their marks and, if ``spelled``, each
        word as one of a million letters."""
        wanted = spark.sparkContext.broadcast(flag_cells(shorts.select(F.col("short").alias("key")), CELLS))

        def mark(batches):
            sent = np.zeros(0, np.uint64)
            for batch in slices(batches, "text"):
                words = find_words(batch.column("text"))
                first = line_words(words)
                hashes = words.hashes()
                exact, own = np.unique(line_hashes(hashes, first), return_index=True)
                new = wanted.value[(exact & np.uint64(NODE_MASK)).view(np.int64) % CELLS] & ~np.isin(exact, sent, assume_unique=True)
                exact, own = exact[new], own[new]
                sent = np.concatenate([sent, exact])
                full = np.flatnonzero(np.diff(first))[own]
                columns = [exact.view(np.int64), np.diff(first)[full], *(m[own].view(np.int64) for m in line_marks(hashes, first))]
                columns = [pa.array(x) for x in columns]
                if spelled:
                    letters = (hashes % np.uint64(0x100000)).astype(np.uint32) + np.uint32(0x10000)
                    lines = [letters[a:b].tobytes().decode("utf-32-le") for a, b in zip(first[full], first[full + 1], strict=True)]
                    columns.append(pa.array(lines, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

        names = ["node", "n", *MARKS, *["line"][: int(spelled)]]
        return docs.select("text").mapInArrow(mark, kind + ", line string" * spelled)

    kind = ", ".join(f"{c} long" for c in ("node", "n", *MARKS))
    part = F.pmod("key", F.lit(parts)).alias("part")
    kinds = marked(shared, spelled=False).select(short, "*").repartition("short").dropDuplicates(["short", "node"])
    sets = shared.join(kinds, "short").drop("short").groupBy(part)
    sets = materialize(sets.applyInArrow(lambda part: nearest_lines(part, similarity), "key long, node long, other long, apart long"))
    text = marked(sets.select(short), spelled=True).repartition(parts, "node").join(sets.select("node").distinct(), "node", "left_semi")
    text = materialize(text.dropDuplicates(["node"]))
    lines = text.select("node", "line")

    def verify(pairs: DataFrame) -> DataFrame:
        """Edit distances by word."""
        both = pairs.join(lines.toDF("a", "x"), "a").join(lines.toDF("b", "y"), "b")
        both = both.withColumn("most", edits(F.char_length("x"), F.char_length("y")))
        return both.where(F.expr("levenshtein(x, y, most) >= 0")).select("a", "b")

    # The nearest line of each joins most groups; then only lines of a set that are still apart are compared.
    nearest = sets.where("other is not null").groupBy("node").agg(F.min(F.struct("apart", "other")).alias("nearest"))
    joined = connected_components(verify(nearest.select(F.col("node").alias("a"), F.col("nearest.other").alias("b"))))
    rows = sets.select("key", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")).repartition("key")
    mixed = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = rows.join(mixed.select("key"), "key", "left_semi").groupBy("node", "component", part).agg(F.collect_list("key").alias("keys"))
    rest = rest.join(text, "node").groupBy("part")
    links = rest.applyInArrow(lambda part: missing_links(part.drop_columns("part"), similarity), "a long, b long")
    groups = connected_components(links.union(joined))
    named = docs.mapInArrow(describe, "id long, line long, node long").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = materialize(named.groupBy("id", "line").agg(F.min("component").alias("component")))
    stays = named.groupBy("component").agg(F.min(F.struct("id", "line")).alias("stays"))
    return named.join(stays, "component").where(F.struct("id", "line") != F.col("stays")).select("id", "line")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """The documents without the lines that nearly repeat another one, see `repeated_lines`.

    All rows and columns stay; a document may end up empty. ``removed_lines`` is added. Rows
    without an id and null texts stay as they are; rows with the same id lose the same lines.
    """
    found = repeated_lines(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), similarity)
    lines = "_" * (max(map(len, docs.columns)) + 1)  # no column has this name
    owner = lines + "id"
    gone = found.groupBy(F.col("id").alias(owner)).agg(F.collect_set("line").alias(lines))
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains(lines, i.cast("long")))
    joined = docs.join(gone, docs[id_col] == F.col(owner), "left")
    text = F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("removed_lines"))


def documents_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with one occurrence of each line that repeats across or within them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeated_lines(docs).select("doc_id", "text", "removed_lines")
