import hashlib
import re

import pytest

from demandcast.llm import jobs
from demandcast.llm.__main__ import main
from demandcast.llm.manifest import MerkleTreeConfig, read_manifest, write_manifest
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    sort_rows,
    collect_sorted_tuples,
    with_colliding_columns,
)
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# Tree sizes for a fan-out of 3: a single leaf, full sibling groups and blocks, and one extra leaf.
ROWS_PER_SOURCE = {
    None: 2,
    "": 1,
    "a": 3,
    "B": 4,
    "é": 9,
    "￿": 10,
    "🙂": 28,
    "hot": 82,
    "x": 1,
    "y": 1,
}


def make_documents_df(spark, rows):
    df = with_colliding_columns(make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(2))
    return df.selectExpr(
        "*", *(f"0 AS {name}" for name in ("tree", "digest", "leaf", "size"))
    )


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def reference_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for pos, proof in zip(positions, proofs):
            group, offset = groups[pos // fan_out], pos % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [sha256_hex(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def test_multi_tier_proofs_match_reference_tree_for_edge_case_rows(spark, tmp_path):
    rows = [
        (-i, None, lang, i, f"text {i}")
        for lang, size in ROWS_PER_SOURCE.items()
        for i in range(size)
    ]
    rows += [(doc_id, "", "odd", None, text) for doc_id, text in EDGE_CASE_ROWS]
    langs = [None, *sorted({row[2] for row in rows} - {None}, key=str.encode)]
    groups = [
        sorted(
            (r[0] is not None, r[0], reference_leaf_hash(r))
            for r in rows
            if r[2] == lang
        )
        for lang in langs
    ]
    subtrees = [
        reference_merkle_tree([leaf for *_, leaf in group], 3) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], 3
    )
    expected = [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs)
    ]

    write_manifest(
        make_documents_df(spark, rows),
        str(tmp_path),
        MerkleTreeConfig(fan_out=3, block_levels=2),
    )
    proof_rows = read_manifest(spark, str(tmp_path)).proofs().collect()
    actual = [
        (r.doc_id, r.leaf, r.subroot, r.root, list(map(tuple, r.proof)))
        for r in proof_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_verify_detects_altered_missing_and_unlisted_rows(spark, tmp_path, capsys):
    def make_rows(*docs):
        return [(doc_id, "web", "en", 1, text) for doc_id, text in docs]

    original_rows = make_rows(
        (1, "a"), (2, None), (3, "c"), (4, "d"), (4, "d"), (5, "e"), (None, "f")
    )
    # A deliberately corrupted copy of the original rows.
    corrupted_rows = make_rows(
        (1, "a"), (2, ""), (4, "d"), (5, "e"), (5, "e"), (6, "g"), (None, "f")
    )
    result_df = write_manifest(
        make_documents_df(spark, original_rows), str(tmp_path)
    ).verify(make_documents_df(spark, corrupted_rows))
    assert collect_sorted_tuples(result_df, "doc_id", "status", "verified") == [
        (1, "intact", True),
        (2, "altered", False),
        (3, "missing", False),
        (4, "intact", True),
        (4, "missing", False),
        (5, "intact", True),
        (5, "unlisted", False),
        (6, "unlisted", False),
        (None, "intact", True),
    ]
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Cartesian|SinglePartition", capsys.readouterr().out
    )


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, tmp_path):
    row = (7, None, None, None, None)
    single_manifest = write_manifest(
        make_documents_df(spark, [row]), str(tmp_path / "lone")
    )
    [actual] = single_manifest.proofs(
        make_df(spark, "doc_id long", [(7,), (7,), (8,)])
    ).collect()
    assert (
        actual.proof == []
        and actual.leaf
        == actual.subroot
        == single_manifest.root
        == sha256_hex("1:7----")
    )

    empty_manifest = write_manifest(
        make_documents_df(spark, []), str(tmp_path / "empty")
    )
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(make_documents_df(spark, [])).collect() == []
    )
    with pytest.raises(ValueError):
        MerkleTreeConfig(fan_out=1)


def test_cli_writes_manifest_and_detects_missing_row(spark, small_data, tmp_path):
    docs_df = jobs.read_table(spark, small_data, "documents")
    docs_df.filter("doc_id != 5").write.parquet(str(tmp_path / "documents.parquet"))
    for job, data_dir in [
        ("document_proofs", small_data),
        ("changed_documents", tmp_path),
    ]:
        main(
            [
                job,
                f"--data={data_dir}",
                f"--manifest-dir={tmp_path}/m",
                f"--output={tmp_path}/{job}",
            ]
        )
    assert spark.read.parquet(f"{tmp_path}/document_proofs").count() == docs_df.count()
    assert spark.read.parquet(f"{tmp_path}/changed_documents").collect() == [
        (5, "missing")
    ]
