"""The manifest's hashes and proofs against trees built in memory from small made-up documents."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillpoint.llm.manifest import document_hash, folded_root, read_proofs, write_manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The last node, and for each of ``nodes`` its neighbours on the way there, level by level."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a // 3 * 3
            proofs[i] += "".join(nodes[run:a] + nodes[a + 1 : run + 3])
            at[i] = a // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r[0] is not None, r[0] or 0, leaf_of(r), r[0]) for r in rows if r[1] == s) for s in sources]
    trees = [tree([leaf for _, _, leaf, _ in g]) for g in groups]
    root, above = tree([top for top, _ in trees])
    return sorted(((doc, leaf, top, root, digest(own + up)) for g, (top, proofs), up in zip(groups, trees, above)
                   for (_, _, leaf, doc), own in zip(g, proofs)), key=str)


# Made up: sources of one to 100 documents, one without a name, repeated and missing ids, nulls in every field.
ROWS = [(i, s, "en", i * 7, f"té{i}\n") for s, n in (("a", 1), ("é", 2), ("Z", 3), (None, 4), ("b", 10), ("c", 27), ("d", 28), ("", 100)) for i in range(n)]
ROWS += [(5, "b", None, None, None), (5, "b", None, None, None), (None, "b", "", 0, ""), (None, None, None, None, None)]


@pytest.mark.parametrize("every", [1, 2, 6])
@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[20:47]])
def test_proofs_equal_those_of_whole_trees(spark, rows, every):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree int").repartition(3)
    proofs = read_proofs(spark, write_manifest(docs, every=every)).withColumn("folded", folded_root(F.col("leaf"), F.col("proof")))
    got = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(F.flatten("proof"), ""), 256), "folded").collect()
    assert sorted((tuple(r[:5]) for r in got), key=str) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_changed_documents_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(ROWS[:30], "doc_id long, source string, lang string, n_chars long, text string")
    proofs = read_proofs(spark, write_manifest(docs))
    changed = docs.select(document_hash().alias("leaf"), document_hash(["doc_id", "source", "lang", "text", "n_chars"]).alias("now"))
    assert proofs.join(changed, "leaf").where(folded_root(F.col("now"), F.col("proof")) == F.col("root")).count() == 0


def test_empty_table_gives_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert read_proofs(spark, write_manifest(docs)).collect() == []
