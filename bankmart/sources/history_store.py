"""Stored type 2 history on plain Parquet, advanced by the load batches it has not seen.

Layout under ``root``, with one random id per run:

- ``versions/run=<id>/open=false``: versions closed by that run.
- ``versions/run=<id>/open=true``: every open version after it, one row per key.
- ``batches/run=<id>``: the batches that the run took in.
- ``runs/<id>``: one row with the run's ``as_of``, the run it builds on and the
  edition of the history that it belongs to; written last, it commits the run.

A run reads only the open set and writes the versions it closes plus the new
open set, so its cost follows the number of keys and changes, not the length
of the history. A run that stops half way leaves no commit record. Of runs that
overlap, readers follow one, and the next run takes in whatever it had missed.
Files are never changed or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.operators import scd2


RUN_RECORD = "run string, parent string, as_of timestamp, columns string, edition int"


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _runs(self) -> list[Row]:
        """Committed runs of the latest edition that the newest one builds on, newest first."""
        try:
            rows = self.spark.read.schema(RUN_RECORD).option("recursiveFileLookup", "true").parquet(f"{self.root}/runs").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        by_id = {r["run"]: r for r in rows}
        chain = [max(rows, key=lambda r: (r["edition"] or 0, r["as_of"], r["run"]))]
        while chain[-1]["parent"]:
            chain.append(by_id[chain[-1]["parent"]])
        return chain

    def _read(self, part: str, runs: list[Row], columns: str) -> DataFrame:
        base = f"{self.root}/{part}"
        reader = self.spark.read.schema(columns).option("basePath", base)
        return reader.parquet(*[f"{base}/run={r['run']}" for r in runs])

    def last_run(self) -> dt.datetime | None:
        runs = self._runs()
        return runs[0]["as_of"] if runs else None

    def _versions(self, runs: list[Row]) -> DataFrame:
        return self._read("versions", runs, f"{runs[0]['columns']}, run string, open boolean")

    def read(self) -> DataFrame | None:
        """The whole committed history: closed versions of all runs plus the newest open set."""
        runs = self._runs()
        if not runs:
            return None
        current = ~F.col("open") | (F.col("run") == runs[0]["run"])
        return self._versions(runs).where(current).drop("run", "open")

    def _commit(self, runs: list[Row], as_of: dt.datetime, merged: DataFrame, batches: DataFrame, edition: int) -> None:
        run = uuid.uuid4().hex
        versions = merged.withColumn("open", F.col(scd2.VALID_TO).isNull())
        versions.write.partitionBy("open").parquet(f"{self.root}/versions/run={run}")
        batches.write.parquet(f"{self.root}/batches/run={run}")
        record = (run, runs[0]["run"] if runs else None, as_of, merged.schema.toDDL(), edition)
        commit = self.spark.createDataFrame([record], RUN_RECORD)
        commit.coalesce(1).write.parquet(f"{self.root}/runs/{run}")

    def take_in(
        self, changes: DataFrame, key: str, check_cols: Sequence[str], value_cols: Sequence[str], batches: DataFrame | None = None
    ) -> DataFrame:
        """One snapshot run per batch later than the stored history, all in one pass; returns the history.

        ``changes`` holds the state of keys after each batch that sent them,
        with the batch's time in ``_run_at``; ``batches`` has the times of all
        batches of the log in one column (by default those in ``changes``).
        Without later batches nothing is written. A batch that the history
        passed over, because it reached the log only after a later one had been
        taken in, is an error that names it: taking it in now would rewrite
        versions that readers have seen.
        """
        runs = self._runs()
        opened = None
        batches = (changes.select(scd2.RUN_TIME) if batches is None else batches).toDF("as_of").distinct()
        if runs:
            reached = F.lit(runs[0]["as_of"])
            taken = self._read("batches", runs, "as_of timestamp, run string").select("as_of")
            late = batches.where(F.col("as_of") <= reached).join(taken, "as_of", "left_anti").orderBy("as_of").limit(10).collect()
            if late:
                names = ", ".join(str(r["as_of"]) for r in late)
                raise scd2.HistoryError(f"late batches {names}: the stored history has reached {runs[0]['as_of']}")
            changes, batches = changes.where(F.col(scd2.RUN_TIME) > reached), batches.where(F.col("as_of") > reached)
            opened = self._versions(runs[:1]).where("open").drop("run", "open")
        as_of = batches.agg(F.max("as_of")).first()[0]
        if as_of is not None:
            scd2.assert_unique(changes, [key, scd2.RUN_TIME], "snapshot state")
            edition = (runs[0]["edition"] or 0) if runs else 0
            self._commit(runs, as_of, scd2.replay(opened, changes, key, check_cols, value_cols), batches, edition)
        elif not runs:
            return scd2.replay(None, changes, key, check_cols, value_cols)  # empty
        return self.read()

    def replace(
        self, changes: DataFrame, key: str, check_cols: Sequence[str], value_cols: Sequence[str], batches: DataFrame
    ) -> DataFrame:
        """Store a new edition, replayed from the whole log, in place of the history so far; returns it.

        For logs that lost or gained earlier batches. Readers of the edition
        before keep it. Later runs build on the new one.
        """
        runs = self._runs()
        batches = batches.toDF("as_of").distinct()
        as_of = batches.agg(F.max("as_of")).first()[0] or (runs[0]["as_of"] if runs else None)
        merged = scd2.replay(None, changes, key, check_cols, value_cols)
        if as_of is None:
            return merged  # nothing stored, and nothing to store
        scd2.assert_unique(changes, [key, scd2.RUN_TIME], "snapshot state")
        self._commit([], as_of, merged, batches, (runs[0]["edition"] or 0) + 1 if runs else 0)
        return self.read()

    def advance(
        self,
        as_of: dt.datetime,
        state: Callable[[dt.datetime], DataFrame],
        key: str,
        check_cols: Sequence[str],
        value_cols: Sequence[str],
    ) -> DataFrame:
        """Apply one snapshot run at ``as_of`` over the whole state, one row per key; returns the history.

        An ``as_of`` earlier than the last run is rejected; the same ``as_of``
        again changes nothing.
        """
        last = self.last_run()
        if last is not None and scd2.as_utc(as_of) < scd2.as_utc(last):
            raise scd2.HistoryError(f"as_of {as_of} is earlier than the stored history ({last})")
        if last is not None and scd2.as_utc(as_of) == scd2.as_utc(last):
            return self.read()
        return self.take_in(state(as_of).withColumn(scd2.RUN_TIME, F.lit(as_of).cast("timestamp")), key, check_cols, value_cols)

    def run_log(self) -> DataFrame:
        """Per batch taken in: versions ``opened`` and ``closed`` by it and ``open_versions`` after it."""
        history = self.read()
        if history is None:
            return self.spark.createDataFrame([], "as_of timestamp, opened bigint, closed bigint, open_versions bigint")
        batches = self._read("batches", self._runs(), "as_of timestamp, run string").select("as_of", F.lit(0).alias("opened"), F.lit(0).alias("closed"))
        starts = history.select(F.col(scd2.VALID_FROM).alias("as_of"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
        ends = history.where(F.col(scd2.VALID_TO).isNotNull()).select(F.col(scd2.VALID_TO).alias("as_of"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
        # One row per batch is left, so the running total is over a short calendar.
        counts = batches.union(starts).union(ends).groupBy("as_of").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        upto = Window.partitionBy(F.lit(0)).orderBy("as_of")
        return counts.withColumn("open_versions", F.sum(F.col("opened") - F.col("closed")).over(upto))
