"""A stored table of Z-scores that follows its inputs as they grow.

The score pairs every distinct version of a company's balance sheet with every
version of its income statement and of its row in the newest snapshot. Appended
rows can only add versions, so an update scores the new versions against those
stored before, and reads neither the histories nor other companies' scores. A
newer snapshot replaces all market values, and with them every score.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE, EQUITY_TABLE, INCOME, schema_of
from fundlake.operators import scoring
from fundlake.plans import loads
from fundlake.sources.paths import names, touch
from fundlake.sources.store import scratch_dir, trial_store

#: What makes a version, by part of the table; ``scores`` holds the scores.
VERSIONS = {
    "balance": ("symbol", *scoring.BALANCE_MEASURES),
    "income": ("symbol", *scoring.INCOME_MEASURES),
    "market": ("symbol", *scoring.MARKET_FIELDS, "last_updated"),
}
_TYPES = {"symbol": "string", "shortname": "string", "marketcap": "bigint", "last_updated": "timestamp_ntz"}
SCHEMAS = {part: schema_of(", ".join(f"{c} {_TYPES.get(c, 'double')}" for c in columns)) for part, columns in VERSIONS.items()}
SCHEMAS["scores"] = schema_of("symbol string, shortname string, alt_z double, altz_rank string, last_updated timestamp_ntz")


class ScoreTable:
    """Scores kept under ``root``, one folder an update.

    An update becomes part of the table by an empty file created last. One that
    fails before can be repeated, and so can one that was done already: it finds
    no new version. Updates run one at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = os.path.join(root, "updates")

    def _done(self) -> list[str]:
        """Updates since the last one that replaced everything."""
        done = names(self.spark, self.log)
        whole = [i for i, name in enumerate(done) if "-whole-" in name]
        return done[whole[-1]:] if whole else done

    def _part(self, part: str) -> DataFrame:
        paths = [os.path.join(self.root, name, part) for name in self._done()]
        paths = [p for p in paths if names(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[part])
        return self.spark.read.schema(SCHEMAS[part]).parquet(*paths)

    def read(self) -> DataFrame:
        """The scores as of the last update; positive ones only."""
        return self._part("scores")

    def _save(self, kind: str, parts: dict[str, DataFrame]) -> None:
        last = (names(self.spark, self.log) or ["0"])[-1]
        name = f"{int(last.split('-')[0]) + 1:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        inputs = {}
        for part, rows in parts.items():
            path = os.path.join(self.root, name, part)
            rows.select(SCHEMAS[part].names).write.parquet(path)
            inputs[part] = self.spark.read.schema(SCHEMAS[part]).parquet(path)
        versions = [inputs[p] if p in inputs else self._part(p) for p in VERSIONS]
        scores = scoring.score_versions(*versions).where(F.col("alt_z") > 0)
        scores.select(SCHEMAS["scores"].names).write.parquet(os.path.join(self.root, name, "scores"))
        touch(self.spark, os.path.join(self.log, name))

    def start(self, balance: DataFrame, income: DataFrame, equity: DataFrame) -> None:
        """Score whole histories, in place of anything stored before."""
        self._save("whole", {
            "balance": balance.select(*VERSIONS["balance"]).distinct(),
            "income": income.select(*VERSIONS["income"]).distinct(),
            "market": scoring.market_versions(equity),
        })

    def _new(self, part: str, rows: DataFrame) -> DataFrame:
        stored = self._part(part)
        columns = VERSIONS[part]
        old = stored.toDF(*[f"_{c}" for c in stored.columns])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
        return rows.select(*columns).distinct().join(old, same, "left_anti")

    def add_balance(self, rows: DataFrame) -> None:
        """Take in rows appended to the balance sheet history."""
        self._save("more", {"balance": self._new("balance", rows)})

    def add_income(self, rows: DataFrame) -> None:
        """Take in rows appended to the income statement history."""
        self._save("more", {"income": self._new("income", rows)})

    def add_snapshot(self, rows: DataFrame) -> None:
        """Take in rows appended to the snapshots. Rows older than the newest
        snapshot change nothing; a newer one takes the place of all before."""
        newest = self._part("market").agg(F.max("last_updated")).first()[0]
        latest = rows.agg(F.max("last_updated")).first()[0]
        if latest is None or (newest and latest < newest):
            return
        market = scoring.market_versions(rows)
        if latest == newest:
            self._save("more", {"market": self._new("market", market)})
        else:
            self._save("whole", {"balance": self._part("balance"), "income": self._part("income"), "market": market})


def incremental_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score table after all loads over the landings in ``root``, brought up
    to date after each append: balance sheets, income statements, and the
    snapshots run by run. Equals the Z-score over the tables with those rows."""
    store = trial_store(spark, root, "incremental-scores")
    table = ScoreTable(spark, scratch_dir(spark, "score-table"))
    table.start(*[store.read(t) for t in (BALANCE.table, INCOME.table, EQUITY_TABLE)])
    table.add_balance(loads.load_statement(spark, root, BALANCE, store=store).rows)
    table.add_income(loads.load_statement(spark, root, INCOME, store=store).rows)
    snapshots = loads.load_equity_info(spark, root, store)
    for (at,) in snapshots.select("last_updated").distinct().orderBy("last_updated").collect():
        table.add_snapshot(snapshots.where(F.col("last_updated") == F.lit(at)))
    return table.read()
