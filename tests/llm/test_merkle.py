import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dailycast.llm import merkle, queries


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree, and for each leaf the siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            run = nodes[i - i % 2 : i - i % 2 + 2]
            path.append(("".join(run[: i % 2]), "".join(run[i % 2 + 1 :])))
        nodes, at = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def by_hand(rows: list[tuple]) -> dict[int, tuple]:
    """The expected result for documents (doc_id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r[0], leaf(r), r) for r in rows if r[2] == x) for x in langs}
    grown = {x: climb([d for _, d, _ in trees[x]]) for x in langs}
    root, upper = climb([grown[x][0] for x in langs])
    out = {}
    for x, above in zip(langs, upper, strict=True):
        for (doc_id, own, row), path in zip(trees[x], grown[x][1], strict=True):
            steps = path + above
            altered = zlib.crc32(str(doc_id).encode()) % 7 == 0 and row[3] is not None
            folded = leaf((*row[:3], row[3] + 1, row[4])) if altered else own
            for before, after in steps:
                folded = digest(before, folded, after)
            out[doc_id] = (own, grown[x][0], root, digest(*(a + b for a, b in steps)), folded, folded == root)
    return out


@pytest.mark.parametrize("levels", [2, 11])
def test_manifest_equals_a_tree_built_by_hand(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    langs = [None] * 3 + ["de"] * 21 + ["é"] + ["en"] * 8 + [""] * 2 + ["fr"] * 5
    rows = [((i * 37) % 101, None if i % 9 == 0 else f"s{i}", x, None if i % 5 == 0 else i, None if i % 7 == 0 else "ł " * (i % 4)) for i, x in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.audited_documents(spark, str(tmp_path)).collect()}
    assert got == by_hand(rows)
    assert {r[-1] for r in got.values()} == {True, False}


def test_manifest_takes_repeated_rows_other_columns_and_empty_tables(spark):
    rows = [(1, "x", "a"), (1, "x", "a"), (1, "x", "a"), (None, "x", "b"), (2, None, None)]
    leaves = spark.createDataFrame(rows, "id long, part string, row string").withColumns({"digest": merkle.digest_of(F.col("id"), F.col("row")), "root": F.lit(1)})
    found = merkle.manifest(leaves, group="part", order="id", digest="digest")
    proven = found.withColumn("folded", merkle.fold(F.col("digest"), F.col("proof"))).collect()
    assert sorted([(r.id, r.part, r.row) for r in proven], key=str) == sorted(rows, key=str)
    assert len({r.root for r in proven}) == 1 and all(r.folded == r.root for r in proven)
    assert merkle.manifest(leaves.limit(0), group="part", order="id", digest="digest").count() == 0
