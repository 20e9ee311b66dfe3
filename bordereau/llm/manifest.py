"""Merkle manifest of a table: a single root hash covering every row, with a short inclusion proof for each.

Rows are hashed into leaves, the leaves of each partition into a subroot, and the subroots into the root. Every tree is
split into aligned blocks of a few levels, which tasks build independently and store in van Emde Boas order. The roots
of one tier of blocks are the leaves of the next, so tasks process one block at a time regardless of partition size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bordereau.functions.text import quoted
from bordereau.llm.batches import ship_package
from bordereau.llm.veb_layout import Subtree, as_digests
from bordereau.operators.joins import union_by_name
from bordereau.operators.ordering import sequence_rows
from bordereau.sources.paths import SharedPath
from bordereau.sources.scratch import materialize_sized

HASHED_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
BLOCK_HEIGHT = 4

_HEADER_FILE = "manifest.json"
_ENTRY_SCHEMA = "tree string, index long, width long, doc_id long, leaf string"
_SUBROOT_SCHEMA = "tree string, index long, width long, member string, leaf string"
_BLOCK_SCHEMA = "tree string, block long, blocks long, height int, leaves int, nodes binary, root string"
_PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(columns: Sequence[str] = HASHED_COLUMNS) -> Column:
    """Return the SHA-256 of a row's values, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    values = (F.col(quoted(name)).cast("string") for name in columns)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its proof. Returns null if either is null."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class ManifestHeader:
    """Metadata needed to verify a proof, plus the number of tiers below and above the subroots."""

    root: str | None
    columns: Sequence[str]
    fanout: int
    block_height: int
    lower_tiers: int
    upper_tiers: int


class Manifest:
    """Reader for a manifest written to ``folder`` by ``write_manifest``."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self.spark, self.folder = spark, folder
        self.header = ManifestHeader(
            **json.loads(SharedPath(spark, f"{folder}/{_HEADER_FILE}").read_text())
        )

    def entries(self) -> DataFrame:
        """Return the ``doc_id``, ``leaf`` digest and position (``tree``, ``index``) of each recorded row."""
        return self._read("entries", _ENTRY_SCHEMA).drop("width")

    def subroots(self) -> DataFrame:
        """Return each ``partition`` and its ``subroot``, which differs between manifests iff the partition does."""
        partition_expr = "substring(nullif(member, ''), 2) AS partition"
        return self._read("subroots", _SUBROOT_SCHEMA).selectExpr(
            partition_expr, "leaf AS subroot"
        )

    def prove(self, entries: DataFrame) -> DataFrame:
        """Add ``subroot``, ``proof`` and ``root`` to any subset of the entries. The input is evaluated several times.

        A proof has one step per level from the leaf to the root, holding the sibling digests ``before`` and ``after``
        the node on the path. Only the blocks on those paths are passed to tasks.
        """
        subroots = self._read("subroots", _SUBROOT_SCHEMA)
        requested = subroots.join(
            entries.selectExpr("tree AS member").distinct(), "member"
        )
        root_proof = subroots.where("index = 0").selectExpr(
            "tree", f"CAST(array() AS {_PROOF_TYPE}) AS proof"
        )
        upper_proofs = self._climb(
            requested, self._tiers("upper", self.header.upper_tiers), root_proof
        )
        subroot_proofs = upper_proofs.selectExpr(
            "member AS tree", "leaf AS subroot", "proof"
        )
        leaf_proofs = self._climb(
            entries, self._tiers("lower", self.header.lower_tiers), subroot_proofs
        )
        return leaf_proofs.withColumn("root", F.lit(self.header.root).cast("string"))

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the table against the root, with one output row per recorded row and per extra row.

        Returns ``doc_id``, the recorded ``leaf``, ``subroot``, ``root`` and ``proof``, the ``folded_root`` recomputed
        from the copy's row, a ``verified`` flag, and a ``status``: intact, altered, missing or unlisted. Rows with a
        duplicate or null id are matched in leaf digest order, so all rows verify if and only if the tables are equal.
        """
        leaves = docs.select(
            F.col("doc_id").cast("long"),
            leaf_digest(self.header.columns).alias("shown"),
        )
        expected = _with_occurrence_key(self.entries(), "leaf")
        actual = _with_occurrence_key(materialize_sized(leaves), "shown")
        joined = materialize_sized(
            expected.join(actual, "row", "full").selectExpr(
                "row.doc_id", "* EXCEPT (row)"
            )
        )
        rows = union_by_name(
            self.prove(joined.where("leaf IS NOT NULL")), joined.where("leaf IS NULL")
        )
        status = """CASE WHEN verified THEN 'intact' WHEN leaf IS NULL THEN 'unlisted'
                         WHEN shown IS NULL THEN 'missing' ELSE 'altered' END AS status"""
        return (
            rows.withColumn("folded_root", compute_root_from_proof("shown", "proof"))
            .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
            .selectExpr(
                "doc_id",
                "leaf",
                "subroot",
                "root",
                "proof",
                "folded_root",
                "verified",
                status,
            )
        )

    def _climb(
        self, requested: DataFrame, tiers: list[DataFrame], root_proofs: DataFrame
    ) -> DataFrame:
        """Recursively build proofs for the ``requested`` leaves of the first tier.

        ``root_proofs`` holds the proof of each tree's root and any columns to pass through.
        """
        if not tiers:
            return requested.join(root_proofs, "tree")
        fanout = self.header.fanout
        leaves_per_block = self.header.fanout**self.header.block_height
        block = F.expr(f"index DIV {leaves_per_block}")
        block_roots = requested.select("tree", block.alias("index")).distinct()
        block_proofs = self._climb(
            block_roots, tiers[1:], root_proofs
        ).withColumnRenamed("index", "block")
        passthrough_cols = root_proofs.drop("tree", "proof").columns

        def prove_block(rows: pa.Table, block_row: pa.Table) -> pa.Table:
            height, leaves, nodes = (
                block_row[name][0].as_py() for name in ("height", "leaves", "nodes")
            )
            subtree = Subtree(fanout, height, leaves, as_digests(nodes))
            proofs = _build_proofs(
                subtree,
                rows["index"].to_numpy() % leaves_per_block,
                block_row["proof"][0].values,
            )
            repeated = {
                name: pa.repeat(block_row[name][0], len(rows))
                for name in passthrough_cols
            }
            return pa.table(
                dict(zip(rows.column_names, rows.columns))
                | repeated
                | {"proof": proofs}
            ).drop("block")

        schema = f"{requested.schema.toNullable().toDDL()}, {root_proofs.drop('tree').schema.toNullable().toDDL()}"
        keys = ["tree", "block"]
        blocks = tiers[0].join(block_proofs, keys).groupBy(*keys)
        return (
            requested.withColumn("block", block)
            .groupBy(*keys)
            .cogroup(blocks)
            .applyInArrow(prove_block, schema)
        )

    def _tiers(self, subfolder: str, num_tiers: int) -> list[DataFrame]:
        return [
            self._read(f"{subfolder}/tier-{tier}", _BLOCK_SCHEMA)
            for tier in range(num_tiers)
        ]

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def write_manifest(
    docs: DataFrame,
    folder: str,
    partition_col: str = "lang",
    columns: Sequence[str] = HASHED_COLUMNS,
    fanout: int = FANOUT,
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Write a manifest of the given ``columns`` of ``docs`` to a new ``folder``. The header is written last.

    Within each value of ``partition_col``, leaves are sorted by ``doc_id`` (nulls first), then by digest; duplicate
    rows each get their own leaf. Nodes are hashed in groups of ``fanout`` (the last may be smaller) until one remains.
    Subroots are sorted bytewise by partition value, nulls first. Null and empty values hash differently, texts are
    never truncated, other columns are ignored regardless of their names, and an empty table has a null root.
    """
    if fanout < 2 or block_height < 1:
        raise ValueError(
            "a node needs at least two children, and a block at least one level"
        )
    spark = docs.sparkSession
    ship_package(spark)
    tree = F.expr(f"coalesce('=' || string({quoted(partition_col)}), '') AS tree")
    leaves = materialize_sized(
        docs.select(
            tree, F.col("doc_id").cast("long"), leaf_digest(columns).alias("leaf")
        )
    )
    entries = _write_and_reload(
        _with_tree_index(leaves, "doc_id", "leaf"), f"{folder}/entries"
    )
    lower_tiers, partition_roots = _write_tree_tiers(
        entries, f"{folder}/lower", fanout, block_height
    )

    upper_leaves = partition_roots.selectExpr("'all' AS tree", "tree AS member", "leaf")
    subroots = _write_and_reload(
        _with_tree_index(upper_leaves, "member"), f"{folder}/subroots"
    )
    upper_tiers, root_df = _write_tree_tiers(
        subroots, f"{folder}/upper", fanout, block_height
    )

    (root,) = root_df.select("leaf").first() or [None]
    header = ManifestHeader(
        root, list(columns), fanout, block_height, lower_tiers, upper_tiers
    )
    SharedPath(spark, f"{folder}/{_HEADER_FILE}").write_text(json.dumps(asdict(header)))
    return Manifest(spark, folder)


def _with_tree_index(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add each row's zero-based ``index`` within its tree and the tree's row count as ``width``.

    The sort is range-partitioned, so large trees are spread across tasks and the window only processes one count per
    range. Ties between identical rows are broken by input partition id.
    """
    sorted_df = df.withColumn("slice", F.spark_partition_id()).orderBy(
        "tree", *order_cols, "slice"
    )
    position_cols = {
        "slice": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    numbered = materialize_sized(sorted_df.withColumns(position_cols))
    by_tree = Window.partitionBy("tree")
    slice_stats = (
        numbered.groupBy("tree", "slice")
        .agg(F.expr("max(row) AS last_row"), F.expr("count(*) AS size"))
        .withColumns(
            {
                "end": F.sum("size").over(by_tree.orderBy("slice")),
                "width": F.sum("size").over(by_tree),
            }
        )
    )
    index_expr = "end - 1 - (last_row - row) AS index"
    return numbered.join(slice_stats, ["tree", "slice"]).selectExpr(
        *df.columns, index_expr, "width"
    )


def _write_tree_tiers(
    nodes: DataFrame, folder: str, fanout: int, block_height: int
) -> tuple[int, DataFrame]:
    """Write tiers of blocks until each tree is reduced to its root. Return the tier count and the roots."""
    leaves_per_block = fanout**block_height

    def build_block(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("index")
        width = leaves["width"][0].as_py()
        height = next(
            (height for height in range(block_height) if fanout**height >= width),
            block_height,
        )
        subtree = Subtree.over(
            as_digests(bytes.fromhex("".join(leaves["leaf"].to_pylist()))),
            fanout,
            height,
        )
        return pa.table(
            {
                "tree": leaves["tree"][:1],
                "block": leaves["block"][:1],
                "blocks": [-(-width // leaves_per_block)],
                "height": np.int32([height]),
                "leaves": np.int32([subtree.leaves]),
                "nodes": [subtree.nodes.tobytes()],
                "root": [subtree.root],
            }
        )

    for tier in count():
        assigned = nodes.selectExpr(
            "tree", f"index DIV {leaves_per_block} AS block", "index", "width", "leaf"
        )
        blocks = _write_and_reload(
            assigned.groupBy("tree", "block").applyInArrow(build_block, _BLOCK_SCHEMA),
            f"{folder}/tier-{tier}",
        )
        nodes = blocks.selectExpr(
            "tree", "block AS index", "blocks AS width", "root AS leaf"
        )
        if nodes.where("width > 1").isEmpty():
            return tier + 1, nodes


def _build_proofs(
    subtree: Subtree, leaf_indices: np.ndarray, upper_steps: pa.Array
) -> pa.Array:
    """Build each leaf's proof: its steps within the subtree, then ``upper_steps``. Shared steps are read only once."""
    steps, step_indices = [], []
    for level in range(subtree.height):
        nodes, inverse = np.unique(
            leaf_indices // subtree.fanout**level, return_inverse=True
        )
        step_indices.append(sum(map(len, steps)) + inverse[:, None])
        siblings = [
            side.to_bytes().cast(pa.string()) for side in subtree.siblings(level, nodes)
        ]
        steps.append(pa.StructArray.from_arrays(siblings, ["before", "after"]))
    step_indices.append(
        np.tile(
            sum(map(len, steps)) + np.arange(len(upper_steps)), (len(leaf_indices), 1)
        )
    )
    paths = np.hstack(step_indices)
    offsets = np.arange(len(leaf_indices) + 1, dtype=np.int32) * paths.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays([*steps, upper_steps]).take(paths.ravel())
    )


def _with_occurrence_key(df: DataFrame, digest_col: str) -> DataFrame:
    """Replace ``doc_id`` with a unique join key ``row``: a struct of the id and the row number within that id."""
    numbered = sequence_rows(df, ["doc_id"], [digest_col])
    return numbered.selectExpr(
        "(doc_id, bigint(position) AS position) AS row", "* EXCEPT (doc_id, position)"
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
