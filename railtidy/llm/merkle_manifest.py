"""Merkle manifests: a root hash for a whole corpus and an inclusion proof for every row.

Each source has a Merkle tree with its rows as leaves, and a top-level tree combines the sources'
subroots. Trees are partitioned into *superblocks*, subtrees of a few thousand nodes whose roots are
the nodes of the next tier. The bottom-up pass keeps only these roots. The top-down pass cogroups
each superblock with the sibling hashes on its path to the root. A single task then rebuilds the
superblock, combines its inner siblings with the outer ones and recomputes the root from each leaf,
so per-row proofs are never shuffled.

Digests are SHA-256 in lowercase hex. A node's digest is the hash of its children's concatenated
digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, GroupedData

from railtidy.functions.sql import all_of, case_when, literal, quoted
from railtidy.operators.frames import aggregate, assign, project, union_all
from railtidy.operators.ordering import with_position
from railtidy.sources.scratch import checkpoint, stage

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_OUTER_PROOF_COLUMNS = ("before", "after", "subroot", "root")
_PROOF_SCHEMA = "before ARRAY<STRING>, after ARRAY<STRING>, subroot STRING, root STRING, folded STRING"


def leaf_hash(columns: Sequence[str] = DOCUMENT_COLUMNS) -> str:
    """Return SQL for a row's leaf hash, encoding each value as ``bytes:value``, or ``-`` if null."""
    values = (f"string({quoted(column)})" for column in columns)
    fields = (
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return f"sha2(concat({', '.join(fields)}), 256)"


def root_from_proof(leaf: str, before: str = "before", after: str = "after") -> str:
    """Return SQL computing the root from a leaf and its proof, to verify rows without the corpus."""
    levels = f"zip_with({before}, {after}, (before, after) -> struct(before, after))"
    return f"aggregate({levels}, {leaf}, (node, run) -> sha2(run.before || node || run.after, 256))"


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _fold_proof(leaf: str, before: list[str], after: list[str]) -> str:
    return reduce(
        lambda node, siblings: _sha256_hex(node.join(siblings)),
        zip(before, after),
        leaf,
    )


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``fan_out`` children per node. Superblock ``height`` never affects results."""

    fan_out: int = 16
    height: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.height < 1:
            raise ValueError("Expected fan_out >= 2 and height >= 1")

    @property
    def superblock(self) -> int:
        return self.fan_out**self.height

    def levels(self, nodes: pd.DataFrame) -> list[list[str]]:
        """Return the digests at each level of a superblock, from its sorted nodes up to its root.

        If the tree has several superblocks in this tier, each is built to full height, even if that
        means hashing a single node.
        """
        levels = [nodes["digest"].tolist()]
        min_height = self.height if nodes["size"].iat[0] > self.superblock else 0
        while len(levels[-1]) > 1 or len(levels) <= min_height:
            levels.append(
                [
                    _sha256_hex("".join(children))
                    for children in batched(levels[-1], self.fan_out)
                ]
            )
        return levels

    def top(self, nodes: pd.DataFrame) -> pd.DataFrame:
        """Reduce a superblock to its root, a single node of the next tier."""
        nodes = nodes.sort_values("position")
        first = nodes.iloc[0]
        node = {
            "tree": first["tree"],
            "position": first["position"] // self.superblock,
            "size": -(-first["size"] // self.superblock),
            "digest": self.levels(nodes)[-1][0],
        }
        return pd.DataFrame([node])

    def prove(self, nodes: pd.DataFrame, outer_proofs: pd.DataFrame) -> pd.DataFrame:
        """Add proofs to a superblock's nodes and recompute the root from each presented digest."""
        nodes = nodes.sort_values("position")
        outer_proof = outer_proofs.iloc[0]
        before = [list(outer_proof["before"])]
        after = [list(outer_proof["after"])]
        for level in reversed(self.levels(nodes)[:-1]):
            groups = list(zip(batched(level, self.fan_out), before, after))
            before = [
                ["".join(group[:i]), *path]
                for group, path, _ in groups
                for i in range(len(group))
            ]
            after = [
                ["".join(group[i + 1 :]), *path]
                for group, _, path in groups
                for i in range(len(group))
            ]
        presented = nodes.get("presented", nodes["digest"])
        start_digests = presented.where(presented.notna(), nodes["digest"])
        return nodes.drop(columns="block").assign(
            before=before,
            after=after,
            subroot=outer_proof["subroot"],
            root=outer_proof["root"],
            folded=list(map(_fold_proof, start_digests, before, after)),
        )


def _group_by_superblock(nodes: DataFrame, shape: TreeShape) -> GroupedData:
    return assign(nodes, {"block": f"position DIV {shape.superblock}"}).groupBy(
        "tree", "block"
    )


@dataclass(frozen=True)
class _MerkleForest:
    """The nodes of each tier, plus each tree's root and the ``tier`` that produced it."""

    tiers: list[DataFrame]
    tops: DataFrame
    shape: TreeShape

    @classmethod
    def over(cls, nodes: DataFrame, shape: TreeShape) -> _MerkleForest:
        """Build the trees from materialized rows of ``digest``, ``tree``, ``size`` and ``position``."""
        tiers, roots = [], []
        schema = "tree BINARY, position BIGINT, size BIGINT, digest STRING"
        while not tiers or not nodes.isEmpty():
            blocks = _group_by_superblock(
                nodes.select("tree", "position", "size", "digest"), shape
            )
            next_tier = checkpoint(
                blocks.applyInPandas(lambda block: shape.top(block), schema)
            )
            roots.append(
                next_tier.where("size = 1").selectExpr("*", f"{len(tiers)} AS tier")
            )
            tiers.append(nodes)
            nodes = next_tier.where("size > 1")
        return cls(tiers, checkpoint(union_all(roots)), shape)

    def proofs(self, root_proofs: DataFrame) -> DataFrame:
        """Return the leaves with their proofs, given the ``tier`` and outer proof of each root."""
        shape, parent_proofs = self.shape, []
        for tier, nodes in reversed(list(enumerate(self.tiers))):
            tier_roots = root_proofs.where(f"tier = {tier}").selectExpr(
                "tree AS owner", "0L AS top", *_OUTER_PROOF_COLUMNS
            )
            outer_proofs = union_all([tier_roots, *parent_proofs]).groupBy(
                "owner", "top"
            )
            cogrouped = _group_by_superblock(nodes, shape).cogroup(outer_proofs)
            schema = f"{nodes.schema.toDDL()}, {_PROOF_SCHEMA}"
            node_proofs = cogrouped.applyInPandas(
                lambda block, path: shape.prove(block, path), schema
            )
            parent_proofs = [
                node_proofs.selectExpr(
                    "tree AS owner", "position AS top", *_OUTER_PROOF_COLUMNS
                )
            ]
        return node_proofs


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    by: str = "source",
    presented: Mapping[str, str] | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root``, proof and verification result.

    Each leaf hashes ``columns``. Leaves are sorted by ``doc_id`` within each value of ``by``, and
    subroots by the bytes of that value. The proof consists of ``before`` and ``after``: the
    concatenated left and right siblings at each level up to the root. ``presented`` maps columns to
    the columns holding a copy's values. ``folded_root`` is computed from that copy's leaf hash and
    the proof, and ``verified`` is true if it equals the root.

    The output has one row per input row, so empty input produces none. Null ids and sources sort
    first, ties on id are broken by leaf hash, and each duplicate row gets its own leaf. Null and
    empty values hash differently, and texts are never truncated. A single leaf is its own subroot,
    and a single subroot is the root. Extra columns are ignored regardless of their names.
    """
    presented = presented or {}
    is_unchanged = all_of(
        f"{quoted(column)} <=> {quoted(copy_column)}"
        for column, copy_column in presented.items()
    )
    leaf_exprs = {
        "tree": f"coalesce(X'00' || binary(string({quoted(by)})), X'')",
        "doc_id": "bigint(doc_id)",
        "digest": leaf_hash(columns),
        "presented": f"if({is_unchanged}, NULL, {leaf_hash([presented.get(c, c) for c in columns])})",
    }
    leaves = stage(project(docs, [], leaf_exprs), "leaves")
    leaves = with_position(leaves, ["tree"], ["doc_id", "digest"])
    # Cast ids to strings: pandas converts integer columns with nulls to doubles, rounding large ids.
    source_trees = _MerkleForest.over(
        assign(leaves, {"doc_id": "string(doc_id)"}), shape
    )
    subroots = source_trees.tops.selectExpr(
        "X'' AS tree", "tree AS source", "tier", "digest"
    )
    top_tree = _MerkleForest.over(with_position(subroots, ["tree"], ["source"]), shape)

    no_siblings = "CAST(array() AS ARRAY<STRING>)"
    root_proof = dict(
        zip(_OUTER_PROOF_COLUMNS, (no_siblings, no_siblings, "digest", "digest"))
    )
    subroot_proofs = top_tree.proofs(assign(top_tree.tops, root_proof))
    leaf_proofs = source_trees.proofs(
        assign(subroot_proofs, {"tree": "source", "subroot": "digest"})
    )
    return leaf_proofs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "digest AS leaf",
        "subroot",
        "root",
        "before",
        "after",
        "folded AS folded_root",
        "folded = root AS verified",
    )


def audit_copy(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Reconcile a later copy of a corpus against its stored manifest, trusting only ``root``.

    For each ``doc_id`` on either side, ``n_intact`` counts rows that have a manifest entry with a
    valid proof, and ``n_unlisted`` counts rows that do not. ``n_missing`` counts valid entries with
    no matching row, and ``n_forged`` counts entries with an invalid proof. ``status`` is the first
    match among ``forged``, ``changed`` (both missing and unlisted), ``missing``, ``unlisted`` and
    ``intact``. Only digests are shuffled, never texts or proofs.

    A null id is treated like any other id. Each duplicate row needs its own leaf, duplicate entries
    count once, and an entry without a leaf or proof counts as forged. Empty inputs produce no rows,
    and extra columns are ignored. A row deleted along with its entry can only be detected by
    rebuilding the root.
    """
    entry_exprs = {
        "doc_id": "bigint(doc_id)",
        "is_proven": f"{root_from_proof('leaf')} <=> {literal(root)}",
        "place": "transform(before, siblings -> length(siblings))",
    }
    entries = project(manifest, ["leaf"], entry_exprs).distinct().drop("place")
    doc_exprs = {
        "doc_id": "bigint(doc_id)",
        "leaf": leaf_hash(columns),
        "is_proven": "boolean(NULL)",
    }
    conditions = {
        "found": "is_proven IS NULL",
        "listed": "is_proven",
        "forged": "NOT is_proven",
    }
    leaf_counts = aggregate(
        union_all([entries, project(docs, [], doc_exprs)]),
        ["doc_id", "leaf"],
        {name: f"count_if({condition})" for name, condition in conditions.items()},
    )
    count_exprs = {
        "n_intact": "sum(least(found, listed))",
        "n_unlisted": "sum(greatest(found - listed, 0))",
        "n_missing": "sum(greatest(listed - found, 0))",
        "n_forged": "sum(forged)",
    }
    status = case_when(
        [
            ("n_forged > 0", "'forged'"),
            ("n_missing > 0 AND n_unlisted > 0", "'changed'"),
            ("n_missing > 0", "'missing'"),
            ("n_unlisted > 0", "'unlisted'"),
            ("true", "'intact'"),
        ]
    )
    return assign(aggregate(leaf_counts, ["doc_id"], count_exprs), {"status": status})
