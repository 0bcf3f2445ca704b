"""Which beginnings conversations share: a trie of their turns, aggregated by ROLLUP.

A conversation becomes rows of ``WIDTH`` columns, one for each turn. ``ROLLUP``
over the columns groups the conversations by all their prefixes at once, and
``grouping_id`` tells how long a prefix is. A longer conversation goes on in
further rows, which are grouped under the node where the row before ended.

Sums over subtrees need no walk through the trie. Each node belongs to its member
with the smallest id, so a conversation owns the last part of its own path. Up to
there it only repeats others. A node's subtree then saves what its members repeat
from that node on, and has a leaf for every member that owns one: plain sums over
members, which a second ROLLUP makes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskscan.sources.workspace import stored

WIDTH = 8
_LIST_SPAN = 4096
_TURN = pa.struct([("id", pa.binary()), ("before", pa.int64())])

#: Every prefix within a row of turns. ``level`` is its number of turns in the row.
ROLLUP_SQL = """
SELECT row, prior, {turns}, {width} - bit_count(grouping_id()) AS level, {totals}
FROM {{rows}}
GROUP BY row, prior, ROLLUP ({turns})
"""


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, id, chars``: turns in order, from 1, each with a digest of its role and text.

    NULL turns come first, and turns with equal numbers in the order of their digests.
    A NULL role or text counts as empty. Rows without a ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    order = W.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "id")
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", said.alias("id"), F.char_length(text).cast("long").alias("chars")
    )
    return turns.select("conv_id", F.row_number().over(order).alias("position"), "id", "chars")


def _node(prior: bytes, turns: list[bytes]) -> bytes:
    return hashlib.md5(b"".join([prior, *turns])).digest() if turns else prior


def _rows(turns: DataFrame, width: int) -> DataFrame:
    """``width`` turns a row: ``conv_id, row, prior, t1.., reach, total, last``.

    ``prior`` is the node before the row; a turn holds its ``id`` and the characters
    ``before`` it. ``reach`` is the depth to which the row leads, one more if the
    conversation goes on. Its last row has the ``total`` characters and ``last`` node.
    """
    names = ["conv_id", "row", "prior", *(f"t{k + 1}" for k in range(width)), "reach", "total", "last"]
    kinds = ["long", "long", "binary", *["struct<id: binary, before: long>"] * width, "long", "long", "binary"]
    types = [pa.int64(), pa.int64(), pa.binary(), *[_TURN] * width, pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        flat = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conv_id, said in groupby(flat, key=lambda row: row[0]):
            number, prior, own, before = 0, b"", [], 0
            for _, position, digest, chars in said:
                if not position:
                    continue
                if len(own) == width:
                    found.append((conv_id, number, prior, *own, (number + 1) * width + 1, None, None))
                    number, prior, own = number + 1, _node(prior, [turn["id"] for turn in own]), []
                own.append({"id": digest, "before": before})
                before += chars
                if len(found) >= 10_000:
                    yield _table(found)
                    found = []
            last = _node(prior, [turn["id"] for turn in own])
            found.append((conv_id, number, prior, *own, *[None] * (width - len(own)), number * width + len(own), before, last))
        if found:
            yield _table(found)

    def _table(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), types)], names)

    ordered = turns.select("conv_id", "position", "id", "chars").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(cut, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds)))


def _prefixes(rows: DataFrame, width: int, totals: str) -> DataFrame:
    """All nodes with their ``totals``: ``depth, node, parent`` and the characters ``before`` their last turn."""
    turns = [f"t{k + 1}" for k in range(width)]
    sql = ROLLUP_SQL.format(turns=", ".join(turns), width=width, totals=totals)
    found = rows.sparkSession.sql(sql, rows=rows)
    last = F.get(F.array(*turns), F.col("level") - 1)
    path = lambda n: F.unhex(F.md5(F.concat("prior", *(F.coalesce(f"{t}.id", F.lit(b"")) for t in turns[:n]))))
    # Columns past the level are NULL, so all ids of a group are those of its prefix.
    parent = F.concat("prior", *(F.when(F.col("level") > k + 1, F.col(f"{t}.id")).otherwise(F.lit(b"")) for k, t in enumerate(turns)))
    return found.where(last.isNotNull() | ((F.col("row") == 0) & (F.col("level") == 0))).select(
        (F.col("row") * width + F.col("level")).alias("depth"),
        F.when(F.col("level") == 0, F.lit(b"")).otherwise(path(width)).alias("node"),
        F.when(F.col("level") == 1, F.col("prior")).when(F.col("level") > 1, F.unhex(F.md5(parent))).alias("parent"),
        F.when(F.col("level") == 0, F.lit(0)).otherwise(last["before"]).alias("before"),
        *found.columns[found.columns.index("level") + 1 :],
    )


def _ends(last: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids (``conv_id``) that end there, ascending and joined by commas.

    Ids are first joined in short ranges, then hashed one range after the other, so
    a node where very many conversations end takes no more memory than others.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        nodes, digests = [], []
        for node, parts in groupby(flat, key=lambda row: row[0]):
            total = hashlib.sha256(next(parts)[2].encode())
            for _, _, ids in parts:
                total.update(b"," + ids.encode())
            nodes.append(node)
            digests.append(total.hexdigest())
            if len(nodes) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests)], ["node", "ends_sha256"])
                nodes, digests = [], []
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests)], ["node", "ends_sha256"])

    span = F.floor(F.col("conv_id") / _LIST_SPAN)
    lists = last.groupBy(F.col("last").alias("node"), span.alias("span")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    return (
        lists.select("node", "span", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "span")
        .mapInArrow(digest, "node binary, ends_sha256 string")
    )


def prefix_trie(turns: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one (depth 0) included.

    ``turns`` is made by :func:`number_turns`; a row with position 0 and no ``id``
    may stand for a conversation without turns. A conversation is a member of all
    nodes on its path. No conversations give no rows.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree),
    ``saved_chars`` (characters that storing each node once saves in the subtree) and
    ``ends_sha256``, the digest of the members that end at the node.
    """
    rows = stored(_rows(turns, width), "turn-rows")
    owned = _prefixes(rows, width, "min(conv_id) AS conv_id, max(reach) AS reach").groupBy("conv_id").agg(
        F.min("before").alias("repeated"), F.max((F.col("reach") == F.col("depth")).cast("long")).alias("leaves")
    )
    last = rows.where("last is not null").select("conv_id", "total", "last")
    members = last.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("repeated", "total").alias("repeated"), F.coalesce("leaves", F.lit(0)).alias("leaves")
    )
    # The owner repeats less than all other members do, so its share is the minimum.
    totals = "min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaves) AS n_leaves, sum(repeated) - min(repeated) AS repeated"
    nodes = stored(_prefixes(rows.join(members, "conv_id"), width, totals), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(children, "node", "left")
        .join(_ends(last), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            (F.col("repeated") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_chars"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
