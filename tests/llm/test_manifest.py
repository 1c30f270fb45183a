"""The Merkle tree against a plain recursive one on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lexrec.llm.manifest import fold, lower_ascii, merkle_proofs, row_digest

SCHEMA = "doc_id long, source string, text string, root string, run int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def top_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def leaf_of(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).withColumn("leaf", row_digest(*map(F.col, ("doc_id", "source", "text"))))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {"a": 17, "b": 16, None: 3, "": 1}, {f"s{i}": 1 + i % 3 for i in range(40)} | {"é": 300}])
def test_every_proof_leads_to_the_root(spark, sizes):
    rows = [(i * 7, source, f"text {i} É") for source, size in sizes.items() for i in range(size)]
    random.Random(1).shuffle(rows)
    subroots = {
        s: top_of([leaf_of(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])]) for s in sizes
    }
    root = top_of([subroots[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    proven = merkle_proofs(frame(spark, rows), "source", ["doc_id"], "leaf")
    found = proven.withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.doc_id, r.source or "", r.leaf) for r in found) == sorted((r[0], r[1] or "", leaf_of(r)) for r in rows)
    assert all((r.subroot, r.root, r.folded) == (subroots[r.source], root, root) for r in found)


def test_changed_texts_do_not_fold_to_the_root(spark):
    proven = merkle_proofs(frame(spark, [(i, "a", "Text") for i in range(20)]), "source", ["doc_id"], "leaf")
    changed = row_digest(F.col("doc_id"), F.col("source"), lower_ascii(F.col("text")))
    assert proven.where(fold(changed, F.col("path")) == F.col("root")).count() == 0


def test_odd_rows_are_proven_too(spark):
    rows = [(None, None, None), (3, "a", ""), (3, "a", ""), (3, "a", "other"), (None, "a", "x" * 300_000), (1, None, None)]
    found = merkle_proofs(frame(spark, rows), "source", ["doc_id"], "leaf")
    assert found.where(fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == len(rows)
    assert merkle_proofs(frame(spark, []), "source", ["doc_id"], "leaf").count() == 0


def test_digests_tell_rows_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("-", "a"), ("", "a"), ("a", "")], "a string, b string")
    assert rows.select(row_digest(F.col("a"), F.col("b"))).distinct().count() == 5
    assert rows.select(lower_ascii(F.lit("AÉz"))).first()[0] == "aÉz"
