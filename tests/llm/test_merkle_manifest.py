from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from railtidy.llm.merkle_manifest import (
    DOCUMENT_COLUMNS,
    TreeShape,
    audit_copy,
    build_manifest,
    root_from_proof,
    leaf_hash,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, frame, collect_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root and each leaf's proof: its left and right siblings at each level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf, proof in enumerate(proofs):
            group, offset = divmod(leaf // span, fan_out)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        nodes, span = [digest(*children) for children in groups], span * fan_out
    return nodes[0], proofs


def reference_manifest(rows, copy_row=lambda row: row, fan_out=16):
    """Yield the expected manifest entries for rows in ``DOCUMENT_COLUMNS`` layout."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], plain_leaf(row))
    ):
        rows_by_source[row[1] is not None, (row[1] or "").encode()].append(row)
    groups = [rows_by_source[key] for key in sorted(rows_by_source)]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, group)), fan_out) for group in groups
    ]
    root, source_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for group, (subroot, leaf_proofs), source_proof in zip(
        groups, trees, source_proofs
    ):
        for row, leaf_proof in zip(group, leaf_proofs):
            node, proof = plain_leaf(copy_row(row)), leaf_proof + source_proof
            for before, after in proof:
                node = digest(before, node, after)
            siblings = [[level[side] for level in proof] for side in (0, 1)]
            yield row[0], plain_leaf(row), subroot, root, *siblings, node, node == root


def collect_document_rows(docs_df):
    return collect_rows(docs_df.select(*DOCUMENT_COLUMNS))


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(16, 1), TreeShape(2, 2)], ids=repr
)
def test_manifest_handles_edge_case_rows_and_varied_source_sizes(spark, shape):
    sizes = {"big": 257, "": 16, "é": 17, "Z": 1, "😀": 4, "￿": 5}
    sizes |= {f"small{n}": 1 + n % 2 for n in range(10)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 1009, generate_text(n, 3), "en", source)
        for n, source in enumerate(sources)
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    copy_df = docs_df.selectExpr(
        "*", "if(doc_id % 3 = 0, 'forged', text) AS digest", "1 AS tree"
    )

    def tamper_with_row(row):
        return (*row[:4], "forged") if row[0] is not None and row[0] % 3 == 0 else row

    assert_same_rows(
        build_manifest(copy_df, presented={"text": "digest"}, shape=shape),
        reference_manifest(
            collect_document_rows(docs_df), tamper_with_row, shape.fan_out
        ),
    )


def test_single_leaf_is_root_and_empty_input_yields_empty_manifest(spark):
    leaf = digest("1:7", "-", "2:fr", "1:3", "5:été")
    manifest_df = build_manifest(make_documents_df(spark, [(7, "été", "fr")]))
    assert collect_rows(manifest_df) == [(7, leaf, leaf, leaf, [], [], leaf, True)]
    assert build_manifest(make_documents_df(spark, [])).collect() == []


def test_stored_proofs_verify_rows_without_full_corpus(spark, no_broadcast):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 5), "en", f"site{n % 2}") for n in range(40)]
    )
    proofs_df = build_manifest(docs_df).select("doc_id", "before", "after", "root")
    tampered_df = docs_df.filter("doc_id < 4").replace(
        generate_text(2, 5), "forged", "text"
    )
    result_df = tampered_df.join(proofs_df, "doc_id").selectExpr(
        "doc_id", f"{root_from_proof(leaf_hash())} = root"
    )
    assert_same_rows(result_df, [(0, True), (1, True), (2, False), (3, True)])


def test_audit_reports_status_per_document(spark):
    def make_row(doc_id, text="kept"):
        return doc_id, "site", None, 4, text

    # Deliberately inject synthetic corruption into both the copy and the manifest.
    original = [
        *map(make_row, range(6)),
        make_row(6),
        make_row(6),
        make_row(None, None),
        make_row(7, "x" * 10**6),
    ]
    copy = [
        make_row(0),
        make_row(1, ""),
        make_row(3, "false"),
        make_row(4),
        make_row(4),
        *original[5:],
        make_row(8),
    ]
    entries = [
        (entry[0], entry[1], *entry[3:6]) for entry in reference_manifest(original)
    ]
    by_id = {entry[0]: entry for entry in entries}
    root = entries[0][2]
    forged = [
        (3, plain_leaf(make_row(3, "false")), *by_id[3][2:]),
        (*by_id[5][:3], None, None),
    ]
    entries = (
        [entry for entry in entries if entry[0] not in (3, 5)] + forged + [by_id[4]]
    )
    proof_schema = "before ARRAY<STRING>, after ARRAY<STRING>"
    manifest_df = frame(
        spark, f"doc_id BIGINT, leaf STRING, root STRING, {proof_schema}", entries
    )
    doc_schema = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING, leaf INT"
    docs_df = frame(spark, doc_schema, copy)
    assert_same_rows(
        audit_copy(docs_df, manifest_df, root),
        [
            (None, 1, 0, 0, 0, "intact"),
            (0, 1, 0, 0, 0, "intact"),
            (1, 0, 1, 1, 0, "changed"),
            (2, 0, 0, 1, 0, "missing"),
            (3, 0, 1, 0, 1, "forged"),
            (4, 1, 1, 0, 0, "unlisted"),
            (5, 0, 1, 0, 1, "forged"),
            (6, 2, 0, 0, 0, "intact"),
            (7, 1, 0, 0, 0, "intact"),
            (8, 0, 1, 0, 0, "unlisted"),
        ],
    )
    assert audit_copy(docs_df.limit(0), manifest_df.limit(0), root).collect() == []
