"""Proofs that rows belong to a dataset."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cohortkit.llm import manifest


def test_a_few_rows_are_proved_and_a_changed_one_is_not(spark):
    rows = spark.createDataFrame([("b" if i % 4 else None, i, f"row {i}") for i in range(150)], "part string, id long, rank string")
    made = manifest.build(rows.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("rank"))), "part", ["id"])
    asked = made.leaves.where("row.id in (0, 7, 149)").select("tree", "rank", F.struct("row.id", "row.leaf").alias("asked"))
    found = manifest.prove(made, asked)
    changed = manifest.row_digest(F.col("asked.id"), F.lit("changed"))
    got = found.select("asked.*", F.col("leaf").alias("stored"), manifest.folded(F.col("asked.leaf"), F.col("proof")).alias("root"), manifest.folded(changed, F.col("proof")).alias("other")).collect()
    assert {r.id for r in got} == {0, 7, 149}
    for r in got:
        text = f"row {r.id}"
        assert r.leaf == r.stored == hashlib.sha256(f"{len(str(r.id))}:{r.id}{len(text)}:{text}".encode()).hexdigest()
        assert r.root == made.root != r.other


def test_a_node_holds_the_digest_of_its_children(spark):
    rows = spark.createDataFrame([(i % 3, i) for i in range(90)], "part int, id long")
    made = manifest.build(rows.withColumn("leaf", manifest.row_digest(F.col("id"))), "part", ["id"])
    nodes = {r.digest: r.children for r in made.nodes.collect()}
    assert all(hashlib.sha256("".join(children).encode()).hexdigest() == digest for digest, children in nodes.items())
    reached, front = 0, [made.root]
    while front:
        front = [c for d in front for c in nodes.get(d, [])]
        reached += sum(d not in nodes for d in front)
    assert reached == 90
