"""The daily load: landed lines are checked one by one, and those that pass are added to the stored star schema.

A full refresh stops at the first bad amount and renumbers every purchase. The daily load sets lines aside that break a
rule, with the reasons, and gives the others ids that continue after the stored ones, so that nothing stored changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.rules import DIMENSIONS, GENDERS, LANDING_TEXT_LIMITS, PRIMARY_KEYS, SEASONS, STAR_SCHEMAS, STAR_TABLES
from tillpoint.operators.cleaning import dedupe_keep_first, first_positions, impute_review_rating, purchase_features, yes_no_flags
from tillpoint.operators.ordering import global_row_number
from tillpoint.operators.star import LOOKUP_DIMENSIONS, build_dim_customers, build_fact
from tillpoint.session import in_parallel
from tillpoint.sources.star import VersionedFolder

LINE = ["source_file", "line_number"]
REQUIRED = [
    "age", "gender", "item_purchased", "category", "location", "size", "color", "season", "review_rating", "subscription_status",
    "shipping_type", "discount_applied", "previous_purchases", "payment_method",
]


def line_rules() -> dict[str, Column]:
    """What the star schema refuses in a landed line: rule name and when it is broken. A null breaks ``not_null`` only."""
    c = F.col
    return {
        **{f"not_null:{name}": F.isnull(name) for name in REQUIRED},
        **{f"max_length:{name}": F.char_length(c(name)) > limit for name, limit in LANDING_TEXT_LIMITS},
        "age_range": ~c("age").between(18, 120),
        "gender_values": ~c("gender").isin(*GENDERS),
        "season_values": ~c("season").isin(*SEASONS),
        "rating_range": ~c("review_rating").between(1, 5),
        "amount_positive": c("purchase_amount") <= 0,
        "loyalty_values": ~c("previous_purchases").between(0, 100),
    }


def check_lines(purchases: DataFrame) -> DataFrame:
    """Typed purchases with ratings filled, flags converted, one row per line, and ``broken``: the rules each line breaks.

    Lines are dealt out by their key before copies are dropped, so no task sorts a whole input file in memory.
    """
    converted = yes_no_flags(impute_review_rating(purchases)).drop("promo_code_used")
    broken = F.array_compact(F.array(*[F.when(wrong, name) for name, wrong in line_rules().items()]))
    return converted.repartition(*LINE).dropDuplicates(LINE).withColumn("broken", broken)


class CheckedLines(VersionedFolder):
    """Landed lines divided into accepted and refused ones. Both parts are written and committed together."""

    def store(self, purchases: DataFrame) -> None:
        checked = check_lines(purchases).withColumn("accepted", F.size("broken") == 0)
        self.publish(checked.write.partitionBy("accepted").parquet)

    def _part(self, accepted: bool) -> DataFrame:
        return self.spark.read.parquet(self.current_folder()).where(F.col("accepted") == accepted).drop("accepted")

    def accepted(self) -> DataFrame:
        """The lines of the newest check that break no rule."""
        return self._part(True).drop("broken")

    def refused(self) -> DataFrame:
        """The lines of the newest check that break a rule, with their values and the rules in ``broken``."""
        return self._part(False)


class GrowingStar(VersionedFolder):
    """A stored star schema and what daily loads have added to it, each load in a folder of its own.

    A load costs as much as its lines and new dimension members; the tables before it are not written again. Which lines a
    load took is recorded with it, so lines that come again are passed over.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        super().__init__(spark, root)
        self.base = base

    def _added(self, name: str) -> DataFrame | None:
        folders = [f"{self.root}/v={version}/{name}" for version in self.versions()]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self) -> dict[str, DataFrame]:
        """The six tables with all committed additions."""
        added = {name: self._added(name) for name in STAR_TABLES}
        return {name: self.base[name].unionByName(more) if more is not None else self.base[name] for name, more in added.items()}

    def append(self, lines: DataFrame) -> DataFrame:
        """Add ``lines`` (as accepted by :class:`CheckedLines`) that no load has taken yet; returns the new fact rows.

        Dimension values match by exact text, and the smallest id counts where a stored name repeats. Other values get ids after
        the highest stored one, by first appearance in file order, and so do purchases. Stored customers stay as they are; new
        ones get the attributes of their first line.
        """
        taken = self._added("lines")
        if taken is not None:
            lines = lines.join(taken, LINE, "left_anti")
        if lines.isEmpty():
            return self.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in STAR_SCHEMAS["fact_purchases"]))
        stored = self.read()

        def highest(table: str) -> int:
            return stored[table].agg(F.max(PRIMARY_KEYS[table])).first()[0] or 0

        def members(table: str, id_name: str, pairs: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
            names = [d for _, d in pairs]
            known = stored[table].groupBy(*names).agg(F.min(id_name).alias(id_name))
            firsts = first_positions(lines.select(*[F.col(p).alias(d) for p, d in pairs], *LINE), names)
            new = global_row_number(firsts.join(known, names, "left_anti"), LINE, id_name)
            new = new.select((F.col(id_name) + highest(table)).alias(id_name), *names)
            return new, known.select(id_name, *names).unionByName(new)

        found = in_parallel([lambda spec=spec: members(*spec) for spec in LOOKUP_DIMENSIONS])
        features = purchase_features(lines)
        strangers = features.where("customer_id is not null").join(stored["dim_customers"].select("customer_id"), "customer_id", "left_anti")
        tables = {table: new for (table, _, _), (new, _) in zip(LOOKUP_DIMENSIONS, found)}
        tables["dim_customers"] = build_dim_customers(dedupe_keep_first(strangers))
        fact = build_fact(features, {table: every for (table, _, _), (_, every) in zip(LOOKUP_DIMENSIONS, found)})
        fact = fact.withColumn("purchase_id", F.col("purchase_id") + highest("fact_purchases"))

        def write(folder: str) -> None:
            in_parallel([lambda n=name: tables[n].write.parquet(f"{folder}/{n}") for name in DIMENSIONS])
            fact.write.parquet(f"{folder}/fact_purchases")
            lines.select(*LINE).write.parquet(f"{folder}/lines")

        return self.spark.read.parquet(f"{self.root}/v={self.publish(write)}/fact_purchases")
