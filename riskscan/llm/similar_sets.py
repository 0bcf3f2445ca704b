"""Groups of documents whose word n-grams overlap: an exact Jaccard join.

Two texts link when their sets of ``WORDS``-word shingles have a Jaccard likeness
of at least ``LIKENESS`` percent; the join returns the connected groups.

*Signature trees* do the comparing. A leaf holds the bitmap of a set's shingles;
a node above has its children's bitmaps combined by OR and the range of their
sizes. Two nodes can only hold linked sets if the bits they share, plus the
shingles that fell on taken bits, reach the overlap that their sizes ask for. Two
trees are walked together, and pairs of nodes below that bound are left out.

1. Sets are ordered: shingles of common passages last, the others by hash. Linked
   sets share one of their first ``n - ceil(0.8 n) + 1`` shingles (prefix
   filtering). Those that occur once in the corpus (``repeats``) are left out.
2. Sets that share such a shingle meet in a task, with small bitmaps, under the
   smallest name among them; so the same sets seldom meet twice, however much they
   share. Trees link those that may be similar. Sets with a common shingle first
   are dealt to several tasks, in pairs of lots, the more the commoner the shingle is.
   Equal sets count as one.
3. Within the few, tight groups so found, trees with a bit for every shingle
   decide exactly. Large groups are compared in pairs of lots as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.llm import repeats
from riskscan.llm.components import components
from riskscan.llm.words import blocks, mix, ngrams, within_rows, words
from riskscan.sources.workspace import stored

WORDS = 5
LIKENESS = 80
LOTS = 8
LOT_SETS = 100_000
LOT_SHINGLES = 500_000
_FAN = 8
_BLOCK_BYTES = 1 << 18
_MEMBER_BITS = 26
_COMMON = np.uint64(1 << 63)


class Leaf(NamedTuple):
    """A set: its name, size, bitmap, and how many shingles fell on taken bits."""

    name: int
    size: int
    bits: int
    hidden: int


class Node(NamedTuple):
    """Sets below, as the OR of their bitmaps and the range of their sizes."""

    bits: int
    hidden: int
    least: int
    most: int
    below: list


class Groups:
    """Union-find over the sets that a task has linked."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, name: int) -> int:
        above = self.above
        while (up := above.get(name, name)) != name:
            above[name] = name = above.get(up, up)
        return name

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.above[max(a, b)] = min(a, b)
        return a != b

    def edges(self) -> pa.RecordBatch:
        """Every linked set with the smallest of its group, so that equal findings of many tasks are equal rows."""
        names = [name for name in self.above if self.root(name) != name]
        columns = [pa.array([self.root(name) for name in names], pa.int64()), pa.array(names, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def signature_tree(leaves: list[Leaf]) -> Node:
    """A tree over sets of at least one member, neighbours in size together."""
    nodes = [Node(x.bits, x.hidden, x.size, x.size, [x]) for x in sorted(leaves, key=lambda x: (x.size, x.bits))]
    while len(nodes) > 1:
        merged = []
        for k in range(0, len(nodes), _FAN):
            part, bits = nodes[k : k + _FAN], 0
            for node in part:
                bits |= node.bits
            merged.append(Node(bits, max(n.hidden for n in part), part[0].least, max(n.most for n in part), part))
        nodes = merged
    return nodes[0]


def _link(one: Node, other: Node, groups: Groups, likeness: int) -> Iterator[tuple[int, int]]:
    """Walk two trees; yield links between sets that weren't connected before."""
    stack = [(one, other)]
    while stack:
        a, b = stack.pop()
        # The overlap o of sets of sizes x and y must have 100 o >= likeness (x + y - o).
        most = min((a.bits & b.bits).bit_count() + min(a.hidden, b.hidden), a.most, b.most)
        if (100 + likeness) * most < likeness * (a.least + b.least):
            continue
        last_a, last_b = isinstance(a.below[0], Leaf), isinstance(b.below[0], Leaf)
        if last_a and last_b:
            x, y = a.below[0].name, b.below[0].name
            if x != y and groups.join(x, y):
                yield x, y
        elif a is b:
            stack += [(p, q) for k, p in enumerate(a.below) for q in a.below[k:]]
        elif last_a or (not last_b and len(b.below) > len(a.below)):
            stack += [(a, q) for q in b.below]
        else:
            stack += [(p, b) for p in a.below]


def link_sets(leaves: list[Leaf], groups: Groups, likeness: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets among ``leaves``, whose bitmaps have equal lengths."""
    if len(leaves) == 2:
        x, y = leaves
        most = min((x.bits & y.bits).bit_count() + min(x.hidden, y.hidden), x.size, y.size)
        if x.name != y.name and (100 + likeness) * most >= likeness * (x.size + y.size) and groups.join(x.name, y.name):
            yield x.name, y.name
    elif leaves:
        tree = signature_tree(leaves)
        yield from _link(tree, tree, groups, likeness)


def _shingles(texts: pa.Array, size: int, common: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct shingles in order) of every text that has words."""
    for block in blocks(texts, _BLOCK_BYTES):
        found = words(block, lower=True)
        at = within_rows(found.first, size)
        hashes = ngrams(found.hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
        first = np.searchsorted(at, found.first)
        for row in np.flatnonzero(np.diff(found.first)).tolist():
            own = hashes[first[row] : first[row + 1]]
            if not len(own):  # fewer words than a shingle has: all of them are one
                few = found.hashes[found.first[row] : found.first[row + 1]]
                own = mix(ngrams(few, len(few)) + np.uint64(len(few)))
            if common is not None:
                own = own >> np.uint64(1)
                own = np.unique(own | np.where(_times(own, common) > 0, _COMMON, np.uint64(0)))
            yield block.rows.start + row, own


def _times(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """About how often each common shingle occurs; 0 for the others. Their top bit isn't part of the hash."""
    return common[((shingles & ~_COMMON) >> np.uint64(64 - len(common).bit_length())).astype(np.int64)]


def _name(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _prefix(shingles: np.ndarray, likeness: int) -> np.ndarray:
    n = len(shingles)
    return shingles[: n + 1 - -(-likeness * n // 100)]


def _bitmap_size(n: int) -> int:
    """Bits for a set of ``n``: a power of two from 1.5 n to 3 n."""
    return 1 << max(6, (3 * n // 2).bit_length())


def _bitmap(places: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[places] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _meetings(lot: int, lots: int) -> list[int]:
    """All pairs of lots that a lot is part of, numbered."""
    return [min(lot, other) * lots + max(lot, other) for other in range(lots)]


def _possible_groups(docs: DataFrame, sets: DataFrame, common, size: int, likeness: int, sketch_bits: int) -> DataFrame:
    """Groups (``node, root``) of all of ``sets`` (``name, size, bits``, each once) that may be similar."""

    def distinct_sets(batch: pa.RecordBatch, seen: set[int]) -> Iterator[tuple[int, np.ndarray]]:
        for _, shingles in _shingles(batch.column(0), size, common.value):
            if (name := _name(shingles)) not in seen:
                seen.add(name)
                yield name, shingles

    def prefixes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, shingles in distinct_sets(batch, set()):
            yield _prefix(shingles, likeness).copy()  # a view would keep the other shingles in memory

    repeated = repeats.repeated_cells(docs.select("text"), prefixes, sketch_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, names, counts = [np.zeros(0, np.uint64)], [], []
            for name, shingles in distinct_sets(batch, seen):
                start = _prefix(shingles, likeness)
                start = start[repeats.maybe_repeated(start, repeated.value)]
                own = [start[start < _COMMON]]
                shared = start[len(own[0]) :]
                lots = np.maximum(LOTS, -(-_times(shared, common.value) // LOT_SETS))
                for n in np.unique(lots).tolist():
                    own += [mix(shared[lots == n] + np.uint64(k + 1)) for k in _meetings(name % n, n)]
                keys += own
                names.append(name)
                counts.append(sum(map(len, own)))
            columns = [np.concatenate(keys).view(np.int64), np.repeat(np.array(names, np.int64), np.array(counts, np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "name"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: set[tuple[int, int]] = set()
        for _, met in groupby(rows, key=lambda row: row[0]):
            own = {name for _, name in met}
            if len(own) > 1:
                least = min(own)
                found.update((least, name) for name in own)
            if len(found) > 100_000:
                yield _pairs(found, "meeting", "name")
                found.clear()
        if found:
            yield _pairs(found, "meeting", "name")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = Groups()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, met in groupby(rows, key=lambda row: row[0]):
            for _ in _by_width({name: (n, bits) for _, name, n, bits in met}, groups, likeness):
                pass
        yield groups.edges()

    # All sets that share a shingle meet under the smallest name among them. Most shingles that
    # two sets share lead to the same one, so a set's bitmap is sent to few meetings.
    meetings = (
        docs.select("text")
        .mapInArrow(deal, "key long, name long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(meet, "meeting long, name long")
        .distinct()
    )
    links = (
        meetings.join(sets.select("name", "size", "bits"), "name")
        .select("meeting", "name", "size", "bits")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(compare, "a long, b long")
    )
    groups = components(links)
    repeated.destroy()  # the groups are stored, so nothing reads the bits again
    return groups


def _pairs(found: Iterable[tuple[int, int]], *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], names)


def _by_width(sets: dict[int, tuple[int, bytes]], groups: Groups, likeness: int) -> Iterator[tuple[int, int]]:
    """Compare sets whose bitmaps have equal lengths, or, folded once, half as long ones.

    Sets with bitmaps of still other lengths differ too much in size.
    """
    widths: dict[int, list[Leaf]] = {}
    for name, (n, raw) in sets.items():
        bits = int.from_bytes(raw, "little")
        widths.setdefault(8 * len(raw), []).append(Leaf(name, n, bits, n - bits.bit_count()))
    for width, leaves in widths.items():
        if len(leaves) > 1:
            yield from link_sets(leaves, groups, likeness)
        if wider := widths.get(2 * width):
            folded = [(x, x.bits >> width | x.bits & (1 << width) - 1) for x in wider]
            folded = [Leaf(x.name, x.size, bits, x.size - bits.bit_count()) for x, bits in folded]
            yield from _link(signature_tree(leaves), signature_tree(folded), groups, likeness)


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most of those whose id isn't in ``members``, so that few texts are shuffled to meet them.

    Ids are looked up by hash in one table of bits, 8 MB in 2,049 rows for any number of members.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _MEMBER_BITS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = members.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    placed = docs.select("doc_id", "text", part.alias("part")).join(F.broadcast(maps), "part")
    return placed.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select("doc_id", "text")


def _exact_links(docs: DataFrame, members: DataFrame, common, size: int, likeness: int) -> DataFrame:
    """Links within groups: ``members`` has ``doc_id, name, root, lots``, a row for each set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, roots, lots = (batch.column(k).to_pylist() for k in (1, 2, 3))
            for row, shingles in _shingles(batch.column(0), size, common.value):
                if _name(shingles) != names[row]:
                    continue  # another text with the same id
                meet = _meetings(names[row] % lots[row], lots[row])
                columns = [[roots[row]] * len(meet), meet, [names[row]] * len(meet), [shingles.tobytes()] * len(meet)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["root", "meeting", "name", "shingles"])

    def compare(met: pa.Table) -> pa.Table:
        names = met.column("name").to_pylist()
        own = [np.frombuffer(s.as_buffer(), np.uint64) for s in met.column("shingles")]
        distinct, place, count = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        bit = np.cumsum(count > 1) - 1  # a shingle of one set alone needs no bit
        width, at, leaves = int(bit[-1]) + 1, 0, []
        for name, shingles in zip(names, own):
            places = place[at : at + len(shingles)]
            at += len(shingles)
            bits = int.from_bytes(_bitmap(bit[places[count[places] > 1]], width), "little")
            leaves.append(Leaf(name, len(shingles), bits, 0))
        groups = Groups()
        for _ in link_sets(leaves, groups, likeness):
            pass
        return pa.Table.from_batches([groups.edges()])

    return (
        _likely_members(docs, members)
        .join(members, "doc_id")
        .select("text", "name", "root", "lots")
        .mapInArrow(sets, "root long, meeting long, name long, shingles binary")
        .groupBy("root", "meeting")
        .applyInArrow(compare, "a long, b long")
    )


def similar_documents(
    docs: DataFrame, size: int = WORDS, likeness: int = LIKENESS, sketch_bits: int = repeats.BITS
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A text of fewer words than ``size`` has one shingle, all its words. NULL, empty
    and blank texts have none and link with nothing. Rows that share an id are compared
    each by its own text, and each has a row in the result; rows without one are
    left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    common = repeats.frequent_cells(
        docs.select("text"), lambda batch: (shingles for _, shingles in _shingles(batch.column(0), size))
    )

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, bitmaps = [0] * len(batch), [None] * len(batch), [None] * len(batch)
            for row, shingles in _shingles(batch.column(1), size, common.value):
                width = _bitmap_size(len(shingles))
                counts[row], names[row] = len(shingles), _name(shingles)
                bitmaps[row] = _bitmap((mix(shingles) & np.uint64(width - 1)).astype(np.int64), width)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.int64()), pa.array(bitmaps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "name", "bits"])

    sets = stored(docs.mapInArrow(name_sets, "doc_id long, n_shingles long, name long, bits binary"), "sets")
    firsts = sets.where("name is not null").groupBy("name", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    distinct = sets.join(firsts.select("doc_id"), "doc_id", "left_semi").select("name", F.col("n_shingles").alias("size"), "bits")
    groups = _possible_groups(docs, distinct, common, size, likeness, sketch_bits)
    members = stored(firsts.join(groups, firsts.name == groups.node).select("doc_id", "name", "n_shingles", "root"), "members")
    lots = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / LOT_SHINGLES).alias("lots"))
    # Stored, so that its size is known: while it is small enough to be sent to all tasks, no text is shuffled.
    placed = stored(members.join(lots, "root").select("doc_id", "name", "root", "lots"), "placed-members")
    links = _exact_links(docs, placed, common, size, likeness)
    linked = components(links)
    common.destroy()
    named = sets.join(linked, sets.name == linked.node, "left").select("doc_id", "n_shingles", F.coalesce("root", "name").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
