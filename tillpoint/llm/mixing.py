"""Mixing sources to target weights: temperature on token shares, realised as permutations of blocks.

A source's weight is its share of all tokens raised to an exponent between 0 (all alike) and 1 (as they are),
normalised. Entropy falls and the repetition of small sources eases as the exponent grows, so bisection finds
the smallest exponent that repeats no source more often than allowed, or the one that meets a target entropy.

A source that is due 1.6 times its tokens goes once whole and once up to a share of 0.6. Its documents are
dealt into ``BLOCKS`` blocks by hash, the blocks are permuted anew for every pass, and the last pass ends with
the block that comes closest to the budget. So a source is never sorted or moved as a whole: each document
finds its turns in a plan of one row for each source, pass and block.
"""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.files import new_folder
from tillpoint.llm.words import ship_package

BLOCKS = 256
MOST_PASSES = 2.0
STEPS = 60


def tempered_weights(tokens: list[float], exponent: float, counts: list[int] | None = None) -> list[float]:
    """The weight of one source for each entry of ``tokens``; ``counts`` tells how many sources have that size."""
    counts = counts or [1] * len(tokens)
    total = sum(t * n for t, n in zip(tokens, counts))
    raw = [(t / total) ** exponent if t else 0.0 for t in tokens]
    whole = sum(w * n for w, n in zip(raw, counts))
    return [w / whole for w in raw]


def entropy(weights: list[float], counts: list[int] | None = None) -> float:
    return -sum(n * w * math.log(w) for w, n in zip(weights, counts or [1] * len(weights)) if w)


def find_exponent(tokens: list[float], budget: float | None = None, most_passes: float = MOST_PASSES,
                  target_entropy: float | None = None, counts: list[int] | None = None) -> float:
    """The smallest exponent in [0, 1] at which no source goes more than ``most_passes`` times and, if given, the
    entropy is at most ``target_entropy``. Without a ``budget`` every source goes once at least."""

    def fits(exponent: float) -> bool:
        weights = tempered_weights(tokens, exponent, counts)
        passes = [w / t for w, t in zip(weights, tokens) if t]
        size = budget if budget is not None else 1 / min(passes)
        return max(passes) * size <= most_passes and (target_entropy is None or entropy(weights, counts) <= target_entropy)

    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def plan_passes(blocks: dict[int, int], wanted: float, seed: str) -> list[tuple[int, int, float, float]]:
    """(pass, block, start, end) of every block's turns; start and end are shares of ``wanted`` tokens."""
    plan, done, turn = [], 0.0, 0
    while sum(blocks.values()):
        order = sorted(blocks)
        random.Random(f"{seed}/{turn}").shuffle(order)
        for block in order:
            if done + blocks[block] / 2 > wanted:
                return plan
            plan.append((turn, block, done / wanted, (done + blocks[block]) / wanted))
            done += blocks[block]
        turn += 1
    return [(0, block, 0.0, 1.0) for block in blocks]


def mix_sources(docs: DataFrame, budget: int | None = None, most_passes: float = MOST_PASSES,
                target_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """The columns of ``docs`` with one row for every time a document is due, and its ``mix_pass`` (from 0), the
    ``mix_weight`` of its source and its ``mix_position``: by that order, every stretch holds all sources at
    their weights.

    Size is counted in words. Without a ``budget`` (in words) the smallest one is taken that leaves no document
    out, so sources only gain. Documents with a null source are a source of their own, sources without a word go
    once, repeated rows are documents of their own, an empty table gives no rows. Columns of the names above are
    replaced. There may be any number of sources: the plan is a stored table, made source by source.
    """
    spark = docs.sparkSession
    ship_package(spark.sparkContext)
    folder = new_folder(spark, "mixture")
    own = [F.col(f"document.`{c}`") for c in docs.columns if c not in ("mix_pass", "mix_weight", "mix_position")]
    docs = docs.alias("document")
    source = F.col("document.source").cast("string")
    size = F.size(F.array_remove(F.split(F.coalesce("document.text", F.lit("")), "[ \\t-\\r]+"), ""))
    draw = F.xxhash64("document.doc_id", "document.text", F.lit(seed))
    block = F.pmod(draw, F.lit(BLOCKS)).cast("int")
    docs.groupBy(source.alias("source"), block.alias("block")).agg(F.sum(size).alias("tokens")).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    # Sources whose sizes differ by less than a thousandth share a row, so there are some ten thousand at most.
    alike = sizes.groupBy(F.floor(F.log("tokens") * 1000)).agg(F.avg("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).collect()
    exponent, total, whole, wanted = 0.0, 1, 1.0, 0.0
    if alike:
        exponent = find_exponent([r.tokens for r in alike], budget, most_passes, target_entropy, [r.n for r in alike])
        total = sizes.agg(F.sum("tokens")).first()[0]
        raised = F.pow(F.col("tokens") / total, F.lit(exponent))
        whole, most = sizes.agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
        wanted = budget if budget is not None else most * whole

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        name, tokens = rows["source"].iloc[0], int(rows["tokens"].sum())
        weight = (tokens / total) ** exponent / whole if tokens else 0.0
        sizes = dict(zip(rows["block"].tolist(), rows["tokens"].tolist()))
        turns = plan_passes(sizes, weight * wanted * (1 + 1e-9), f"{seed}/{name}")
        found = pd.DataFrame(turns, columns=["mix_pass", "block", "start", "end"])
        return found.assign(source=name, mix_weight=weight)[["source", "block", "mix_pass", "mix_weight", "start", "end"]]

    # At most BLOCKS rows for each source meet in one task.
    blocks.groupBy("source").applyInPandas(
        plan, "source string, block int, mix_pass int, mix_weight double, start double, end double").write.parquet(f"{folder}/turns")
    turns = spark.read.parquet(f"{folder}/turns").alias("turn")
    due = docs.join(turns, source.eqNullSafe(F.col("turn.source")) & (block == F.col("turn.block")))
    inside = F.pmod(F.xxhash64(draw, "turn.mix_pass"), F.lit(1 << 30)) / (1 << 30)
    position = F.col("turn.start") + inside * (F.col("turn.end") - F.col("turn.start"))
    return due.select(*own, "turn.mix_pass", "turn.mix_weight", position.alias("mix_position"))
