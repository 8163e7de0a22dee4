"""Removal of shared passages against a search of every run of words in every other document."""

import random
import re

import pytest

from tillpoint.llm import shared_passages
from tillpoint.llm.shared_passages import COVER, COVER_PERIOD, remove_shared_passages


def expected(rows, passage):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, w in words:
        for at in range(len(w) - passage + 1):
            run = tuple(w[at : at + passage])
            first[run] = min(first.get(run, i), i, key=lambda x: (x is None, x))
    out = []
    for i, w in words:
        gone = set()
        for at in range(len(w) - passage + 1):
            least = first[tuple(w[at : at + passage])]
            if least is not None and (i is None or least < i):
                gone.update(range(at, at + passage))
        out.append((i, len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone)))
    return sorted(out, key=str)


def test_cover_has_every_difference():
    assert {(a - b) % COVER_PERIOD for a in COVER for b in COVER} == set(range(COVER_PERIOD))


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_removes_what_a_search_of_all_runs_finds(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(shared_passages, "BLOCK_BYTES", block_bytes)
    draw = random.Random(5)
    # Made up: passages of just under, exactly and over the length asked for, at any offset, with odd white space.
    fresh = lambda n: [f"w{draw.randrange(10**6)}é" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 80, 300)]
    rows = [(i, "".join(w + draw.choice([" ", "\n", " \t"]) for part in
             ([fresh(draw.randrange(40))] + [p for q in draw.sample(passages, 2) for p in (q, fresh(draw.randrange(3)))]) for w in part))
            for i in range(60)]
    rows += [(3, rows[3][1]), (70, rows[3][1]), (None, rows[5][1]), (None, None), (71, None), (72, ""), (73, " \n"), (74, "x " * 500), (75, "x " * 120)]
    docs = spark.createDataFrame([(*r, "e") for r in rows], "doc_id long, text string, block string").repartition(4)
    got = [tuple(r) for r in remove_shared_passages(docs).collect()]
    assert sorted(got, key=str) == expected(rows, 50)
    assert sum(r[2] for r in got) > 5000


def test_empty_table_and_short_passages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_shared_passages(docs).collect() == []
    with pytest.raises(ValueError):
        remove_shared_passages(docs, COVER_PERIOD)
