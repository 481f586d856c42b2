"""A Merkle manifest of a dataset, stored as a persistent tree (Driscoll et al., 1989).

Every row is a leaf. The leaves of a group, such as a language, form a tree with a *subroot*, and
the subroots form the top tree. A tree is stored in aligned *blocks*, each a single row holding a
complete subtree of a few levels. The roots of one layer of blocks are the leaves of the next.

Stored nodes are immutable. Changing a leaf creates a *version* by path copying: the leaf's
ancestors are copied and all other nodes are shared. Each leaf block also stores the path from its
own root to the manifest root, so a version can be computed locally from its block. Versions
therefore never contend for an upper node, however many there are.

Digests are lowercase hex SHA-256, and a node hashes the concatenated hex digests of its children.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName, as_column
from tallyweave.llm.scratch import materialize
from tallyweave.operators.joins import lookup
from tallyweave.operators.ranking import number_rows

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Group trees are numbered from 1, in group order.
TOP_TREE = 0

_DIGEST_CHARS = 64
_BLOCK_KEYS = ["tree", "block"]
_NODE_KEYS = ["tree", "level", "index"]
_PATH_TYPE = "ARRAY<STRUCT<tree: BIGINT, level: INT, index: BIGINT, left: STRING, right: STRING>>"


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and levels per block. Only ``fan_out`` affects digests."""

    fan_out: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs at least two children and a block at least one level"
            )

    @property
    def block_size(self) -> int:
        """The number of nodes at the bottom of a full block."""
        return self.fan_out**self.block_levels


@dataclass(frozen=True)
class Manifest:
    """The materialized Merkle tree of a dataset. ``root`` is None if the dataset is empty."""

    root: str | None
    shape: TreeShape
    _leaf_blocks: DataFrame
    _layers: Sequence[DataFrame]

    def proofs(self) -> DataFrame:
        """Return each leaf's ``id``, ``tree``, ``position``, ``leaf``, ``subroot`` and ``proof``.

        An inclusion proof has one step per ancestor, from leaf to root. Each step holds the
        ancestor's node key and the ``left`` and ``right`` sibling digests. See :func:`folded` and
        :func:`proof_digest`.
        """
        leaves = _with_paths(
            _explode_block_members(self._leaf_blocks, self.shape), self.shape
        )
        return leaves.selectExpr(
            "ids[place] AS id",
            "tree",
            "position",
            "digest AS leaf",
            "subroot",
            "path AS proof",
        )

    def versions(self, changes: DataFrame) -> DataFrame:
        """Create an independent tree version for each change from ``leaf`` to ``new_leaf``.

        Returns the leaf's ``id``, ``tree`` and ``position``, the version's ``root`` and its
        ``copied`` nodes from the new leaf upwards. Changes are deduplicated, and each applies to
        every leaf with a matching digest. Changes with a null or unmatched digest are ignored.
        """
        changes_df = (
            changes.select("leaf", "new_leaf")
            .dropna()
            .distinct()
            .toDF("digest", "new_leaf")
        )
        leaves = _explode_block_members(
            self._leaf_blocks.select(*_BLOCK_KEYS, "digests"), self.shape
        ).drop("digests")
        edits = lookup(
            leaves.join(changes_df, "digest"), self._leaf_blocks, _BLOCK_KEYS, "inner"
        )
        path_copy_sql = """aggregate(
            path, array(struct(tree, 0 AS level, position AS index, new_leaf AS digest)),
            (nodes, step) -> array_append(nodes, struct(
                step.tree AS tree, step.level AS level, step.index AS index,
                sha2(step.left || element_at(nodes, -1).digest || step.right, 256) AS digest)))"""
        versions = _with_paths(edits, self.shape).selectExpr(
            "ids[place] AS id", "tree", "position", f"{path_copy_sql} AS copied"
        )
        return versions.withColumn("root", F.element_at("copied", -1)["digest"])

    def nodes(self, version: DataFrame | None = None) -> DataFrame:
        """Return each node's ``tree``, ``level``, ``index`` and ``digest``. Leaves are at level 0.

        If ``version`` is one row of :meth:`versions`, its copied nodes replace the originals.
        """
        leaves = _explode_block_members(self._leaf_blocks, self.shape)
        node_dfs = [
            leaves.selectExpr("tree", "0 AS level", "position AS index", "digest")
        ]
        nodes_per_block = (
            f"bigint(pow({self.shape.fan_out}, {self.shape.block_levels} - up - 1))"
        )
        for blocks in self._layers:
            levels = blocks.selectExpr(
                *_BLOCK_KEYS, "level", "posexplode(runs) AS (up, of_level)"
            )
            node_dfs.append(
                levels.selectExpr(
                    "*", "posexplode(of_level) AS (place, run)"
                ).selectExpr(
                    "tree",
                    "level + up + 1",
                    f"block * {nodes_per_block} + place",
                    "sha2(run, 256)",
                )
            )
        base_nodes = reduce(DataFrame.union, node_dfs)
        if version is None:
            return base_nodes
        copied_nodes = version.select(F.inline("copied"))
        return base_nodes.join(copied_nodes, _NODE_KEYS, "left_anti").union(
            copied_nodes
        )


def build_manifest(
    df: DataFrame,
    fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS,
    key_col: str = "doc_id",
    group_col: str = "lang",
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a Merkle tree over each row's ``fields``. Only digests are shuffled, never full rows.

    Within each group, leaves are sorted by ``key_col``. Every ``fan_out`` consecutive nodes are
    hashed into a parent, as is any remainder, even a single node. This repeats until only the
    subroot is left. The subroots are combined into the root the same way, in ascending group order.

    Nulls sort first, and rows with a null ``group_col`` form their own group. Ties on the key are
    broken by digest, and each duplicate row gets its own leaf. An empty table has no root and no
    nodes. Each row is hashed in one piece, using about three times its size in memory. Other
    columns are ignored.
    """
    digests_df = df.select(key_col, group_col, leaf_digest(*fields)).toDF(
        "id", "group", "digest"
    )
    digest_table = materialize(digests_df)
    ordered_df = number_rows(digest_table.rows, ["group", "id", "digest"])
    digest_table.discard()
    group_stats = ordered_df.groupBy("group").agg(F.min("position"), F.count("*"))
    numbered_groups = number_rows(
        group_stats.toDF("group", "first", "width"), ["first"], "tree"
    )
    groups = materialize(numbered_groups, widest=F.zeroifnull(F.max("width")))
    leaves = lookup(ordered_df, groups.rows, ["group"]).selectExpr(
        "tree", "width", "position - first AS position", "digest", "id"
    )
    group_layers = _layers(leaves, groups.found["widest"], shape)
    subroots = group_layers[-1].selectExpr(
        f"{TOP_TREE}L AS tree",
        f"{groups.count}L AS width",
        "tree - 1 AS position",
        "top AS digest",
    )
    top_layers = _layers(subroots, groups.count, shape)

    root_path = top_layers[-1].selectExpr(
        *_BLOCK_KEYS, f"CAST(array() AS {_PATH_TYPE}) AS above"
    )
    subroot_paths = _with_paths(
        _explode_block_members(
            _propagate_paths_down(top_layers, root_path, shape), shape
        ),
        shape,
    ).selectExpr(
        "position + 1 AS tree", "0L AS block", "path AS above", "digest AS subroot"
    )
    leaf_blocks = materialize(
        _propagate_paths_down(group_layers, subroot_paths, shape)
    ).rows
    root_row = top_layers[-1].select("top").first()
    return Manifest(
        root_row and root_row[0], shape, leaf_blocks, [*group_layers, *top_layers]
    )


def leaf_digest(*fields: ColumnOrName) -> Column:
    """Hash the fields, encoding each as ``<bytes>:<text>``, or as ``-`` if null."""
    texts = [as_column(field).cast("string") for field in fields]
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def folded(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf and its proof. A valid leaf yields the manifest root."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["left"], digest, step["right"]), 256)

    return F.aggregate(proof, as_column(leaf), hash_parent)


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _layers(nodes: DataFrame, max_width: int, shape: TreeShape) -> list[DataFrame]:
    """Materialize layers of blocks over ``nodes``, bottom-up, until each tree fits in one block."""
    layers, block_size = [], shape.block_size
    while not layers or max_width > block_size ** len(layers):
        layers.append(
            materialize(
                _build_blocks(nodes, len(layers) * shape.block_levels, shape)
            ).rows
        )
        width_sql = f"(width + {block_size - 1}) div {block_size} AS width"
        nodes = layers[-1].selectExpr(
            "tree", width_sql, "block AS position", "top AS digest"
        )
    return layers


def _build_blocks(nodes: DataFrame, level: int, shape: TreeShape) -> DataFrame:
    """Group nodes into blocks, each with its member ``digests`` and its root digest, ``top``.

    For each level, ``runs`` holds the concatenated child digests of every parent. ``width`` is the
    number of nodes in the whole tree at this ``level``.
    """
    members = F.sort_array(
        F.collect_list(F.struct(*nodes.drop("tree", "width").columns))
    )
    agg_cols = [
        members[name].alias(f"{name}s")
        for name in ("digest", "id")
        if name in nodes.columns
    ]
    block_col = F.expr(f"position div {shape.block_size} AS block")
    fan_out = shape.fan_out
    blocks = (
        nodes.groupBy("tree", "width", block_col)
        .agg(*agg_cols)
        .selectExpr(
            "*",
            f"{level} AS level",
            "digests AS top",
            "CAST(array() AS ARRAY<ARRAY<STRING>>) AS runs",
        )
    )
    children_sql = f"transform(sequence(1, size(top), {fan_out}), at -> array_join(slice(top, at, {fan_out}), ''))"
    for height in range(shape.block_levels):
        runs_sql = (
            f"if(width > {fan_out**height}, array_append(runs, {children_sql}), runs)"
        )
        parents_sql = (
            f"coalesce(transform(get(runs, {height}), run -> sha2(run, 256)), top)"
        )
        blocks = blocks.withColumn("runs", F.expr(runs_sql)).withColumn(
            "top", F.expr(parents_sql)
        )
    return blocks.withColumn("top", F.col("top")[0])


def _propagate_paths_down(
    layers: list[DataFrame], paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate the top layer's ``paths`` down and return the bottom layer's blocks.

    Each block gets the path ``above`` its root and inherits any extra columns of ``paths``.
    """
    inherited_cols = paths.drop(*_BLOCK_KEYS, "above").columns
    for blocks in reversed(layers[1:]):
        members = _with_paths(
            _explode_block_members(blocks.join(paths, _BLOCK_KEYS), shape), shape
        )
        paths = members.selectExpr(
            "tree", "position AS block", "path AS above", *inherited_cols
        )
    return layers[0].join(paths, _BLOCK_KEYS)


def _explode_block_members(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Explode blocks into one row per bottom-level node.

    Adds the node's ``digest``, its offset in the block (``place``) and its tree ``position``.
    """
    members = blocks.selectExpr("*", "posexplode(digests) AS (place, digest)")
    return members.withColumn("position", F.expr(f"block * {shape.block_size} + place"))


def _with_paths(members: DataFrame, shape: TreeShape) -> DataFrame:
    """Add each member's ``path`` to the root: the steps within its block, then those ``above``."""

    def build_step_sql(height: int) -> str:
        subtree_size = shape.fan_out ** (height + 1)
        fan_out = shape.fan_out
        children_sql = f"get(runs, {height})[int(place div {subtree_size})]"
        offset_sql = f"int(place div {fan_out**height} % {fan_out} * {_DIGEST_CHARS})"
        return f"""struct(tree, level + {height + 1} AS level, position div {subtree_size} AS index,
            left({children_sql}, {offset_sql}) AS left,
            substring({children_sql}, {offset_sql} + {_DIGEST_CHARS + 1}) AS right)"""

    block_path_sql = f"slice(array({', '.join(map(build_step_sql, range(shape.block_levels)))}), 1, size(runs))"
    return members.withColumn("path", F.expr(f"concat({block_path_sql}, above)"))
