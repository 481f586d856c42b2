"""Test the manifest and its versions against reference Merkle trees built in pure Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyweave.llm.manifest import TreeShape, build_manifest, folded, proof_digest
from tests.llm.corpora import row_multiset, documents, edge_case_rows, text

FIELDS = ["doc_id", "text", "lang"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def merkle_root_and_proof(
    nodes: list[str], index: int, fan_out: int
) -> tuple[str, list[str]]:
    """Return the Merkle root and the sibling hashes on the path from leaf ``index`` to the root."""
    siblings = []
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        index, offset = divmod(index, fan_out)
        siblings += chunks[index][:offset] + chunks[index][offset + 1 :]
        nodes = [digest(*chunk) for chunk in chunks]
    return nodes[0], siblings


def group_leaves(rows: list[tuple]) -> list[list[tuple]]:
    """Group ``(id, leaf, group)`` rows into sorted ``(id, leaf)`` lists, ordered by group key."""
    keys = sorted(
        {row[2] for row in rows}, key=lambda k: (k is not None, (k or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
    return [[row[:2] for row in sorted_rows if row[2] == key] for key in keys]


def expected_proofs(groups: list[list[tuple]], fan_out: int) -> list[tuple]:
    """Return ``(id, leaf, subroot, root, proof digest)`` for each leaf."""
    trees = [[leaf_hash for _, leaf_hash in group] for group in groups]
    subroots = [merkle_root_and_proof(tree, 0, fan_out)[0] for tree in trees]
    proofs = []
    for group_idx, group in enumerate(groups):
        root, root_proof = merkle_root_and_proof(subroots, group_idx, fan_out)
        for leaf_idx, row in enumerate(group):
            subroot, subtree_proof = merkle_root_and_proof(
                trees[group_idx], leaf_idx, fan_out
            )
            proofs.append((*row, subroot, root, digest(*subtree_proof, *root_proof)))
    return proofs


def root_after_update(
    groups: list[list[tuple]], tree: int, position: int, new_leaf: str, fan_out: int
) -> str:
    trees = [[leaf_hash for _, leaf_hash in group] for group in groups]
    trees[tree - 1][position] = new_leaf
    return merkle_root_and_proof(
        [merkle_root_and_proof(leaves, 0, fan_out)[0] for leaves in trees], 0, fan_out
    )[0]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sizes = {
        "en": 130,
        "é": 64,
        "Z": 65,
        "": 1,
        "😀": 9,
        "\uffff": 8,
        "a": 2,
        "b": 1,
        "c": 1,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-500, 500), len(langs))
    docs = [(doc_id, text(rng, 5), lang) for doc_id, lang in zip(ids, langs)]
    return [
        *docs,
        (ids[0], "same id", "en"),
        *((*row, None) for row in edge_case_rows(1000)),
    ]


@pytest.fixture(
    scope="module", params=[TreeShape(8, 2), TreeShape(3, 1)], ids=["wide", "deep"]
)
def built(request, spark, rows):
    manifest = build_manifest(
        documents(spark, rows, "lang STRING"), FIELDS, shape=request.param
    )
    return manifest, group_leaves([(row[0], leaf(*row), row[2]) for row in rows])


def test_proofs_match_reference_tree_and_verify_against_root(built):
    manifest, groups = built
    expected = expected_proofs(groups, manifest.shape.fan_out)
    proof_cols = folded("leaf", "proof"), proof_digest("proof")
    assert row_multiset(
        manifest.proofs().select("id", "leaf", "subroot", *proof_cols)
    ) == Counter(expected)
    assert manifest.root == expected[0][3]


def test_version_root_matches_tree_rebuilt_with_updated_leaf(spark, built):
    manifest, groups = built
    leaves = [leaf_hash for group in groups for _, leaf_hash in group]
    changes = [(leaf_hash, digest(leaf_hash)) for leaf_hash in leaves]
    changes += [
        changes[0],
        (leaves[1], leaves[1]),
        (digest("unknown"), leaves[0]),
        (None, None),
    ]
    versions = manifest.versions(
        spark.createDataFrame(changes, ["leaf", "new_leaf"])
    ).collect()
    assert len(versions) == len(leaves) + 1
    assert sum(version.root == manifest.root for version in versions) == 1
    for _, tree, position, copied, root in versions:
        assert root == root_after_update(
            groups, tree, position, copied[0].digest, manifest.shape.fan_out
        )


def test_version_copies_only_updated_path_and_shares_other_nodes(spark, rows, built):
    manifest, _ = built
    updated_row = (rows[5][0], "changed", rows[5][2])
    change_df = spark.createDataFrame(
        [(leaf(*rows[5]), leaf(*updated_row))], ["leaf", "new_leaf"]
    )
    version_df = manifest.versions(change_df)
    updated_df = documents(spark, [updated_row, *rows[:5], *rows[6:]], "lang STRING")
    rebuilt = row_multiset(
        build_manifest(
            updated_df, FIELDS, shape=TreeShape(manifest.shape.fan_out)
        ).nodes()
    )
    assert row_multiset(manifest.nodes(version_df)) == rebuilt
    assert row_multiset(
        version_df.select(F.inline("copied"))
    ) == rebuilt - row_multiset(manifest.nodes())


@pytest.mark.parametrize("few", [[], [(1, "only", "en")]], ids=["no row", "one row"])
def test_empty_and_single_row_tables(spark, few):
    manifest = build_manifest(documents(spark, few, "lang STRING"), FIELDS)
    assert manifest.root == (leaf(*few[0]) if few else None)
    actual = manifest.proofs().select("subroot", proof_digest("proof")).collect()
    assert list(map(tuple, actual)) == [(manifest.root, digest())] * len(few)
