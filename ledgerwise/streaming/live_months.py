"""Results per practice-month, kept current while files and ledger lines both change.

Every version of a file leaves a small state per practice-month it has rows for:
totals, or how often each value occurs. A change replaces the state of its path,
so the months to work on are those of the old and the new version. Only these are
put together again, from the states of their current files; no row is read twice.
Ledger lines come as a stream of their own and touch the months of their keys.

Batches are written whole and count once their commit exists, as in
:class:`~ledgerwise.streaming.incremental.IncrementalStandardizer`. Each judged
month is a new version of its row; a month without rows gets an empty one.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE
from ledgerwise.operators.aggregates import (MEASURE_KEYS, check_aggregates, named_measure_values, pick_named_aggregates,
                                             place_number)
from ledgerwise.operators.reconcile import BILLING_MEASURES, DEFAULT_THRESHOLD, WIDE_COLUMNS, reconcile_tolerance, with_match_key
from ledgerwise.operators.standardize import standardize_detail
from ledgerwise.operators.summarize import reconcilable_summary
from ledgerwise.plans.billing import BillingPlan
from ledgerwise.session import staged
from ledgerwise.sources.ledger import LEDGER_KEY, LEDGER_MEASURES
from ledgerwise.sources.tables import BillingTables
from ledgerwise.spec import MEASURE_COLUMNS, MEASURE_TARGETS
from ledgerwise.streaming.incremental import GROUP
from ledgerwise.streaming.tree_changes import FIRST_TREE, ChangedTreeStandardizer, changed_rows

_VERSION = "file_path string, changed_at timestamp, change_id long, source_system string, practice string, readable boolean"
_LEDGER_LINE = f"line_id long, {LEDGER_KEY} string, loaded_at timestamp, " + ", ".join(
    f"{c} decimal(18,2)" for c in LEDGER_MEASURES.values())


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


class LiveMonths(ChangedTreeStandardizer):
    """Keeps results per practice-month under ``state_dir``; subclasses say which."""

    STATE = ""  # columns of a file's state for a practice-month
    RESULT = ""  # columns of the result besides the practice-month

    def __init__(self, spark: SparkSession, tables: BillingTables, state_dir: str):
        super().__init__(spark, tables, state_dir)
        self._one_at_a_time = threading.Lock()  # two streams may share this object

    def _file_states(self, detail: DataFrame) -> DataFrame:
        """Per file and practice-month of standardized rows: :attr:`STATE`."""
        raise NotImplementedError

    def _results(self, states: DataFrame) -> DataFrame:
        """Practice-months and :attr:`RESULT` from the states of their current files."""
        raise NotImplementedError

    @property
    def _state_schema(self) -> T.StructType:
        return _schema(f"file_path string, change_id long, source_system string, practice string, period string, {self.STATE}")

    def _states_of(self, detail: DataFrame, news: DataFrame, batch_id: int, attempt: str) -> DataFrame:
        """The states of the new versions, from standardized rows with a period."""
        states = self._file_states(detail).withColumnRenamed("file_id", "change_id")
        return states.join(news.select("file_path", "change_id"), ["file_path", "change_id"], "left_semi")

    def _all(self, table: str, schema: T.StructType, batch_id: int, attempt: str) -> DataFrame:
        """Rows of earlier batches and of this one."""
        return self._read(table, schema).unionByName(self._batch_rows(table, schema, batch_id, attempt)).drop("batch_id", "attempt")

    def _apply(self, versions: DataFrame, detail: DataFrame, batch_id: int) -> None:
        """Take in new versions of files with their standardized rows, whose ``file_id`` is the version's ``change_id``."""
        attempt = uuid.uuid4().hex
        order = F.struct("changed_at", "change_id")
        known = (self._read("versions", _schema(_VERSION)).join(versions.select("file_path"), "file_path", "left_semi")
                 .groupBy("file_path").agg(F.max(order).alias("known")))
        # A repeated or overtaken change is no longer news.
        newer = versions.join(known, "file_path", "left").where(F.col("known").isNull() | (order > F.col("known")))
        self._write(newer.select(*_schema(_VERSION).fieldNames()), "versions", batch_id, attempt)
        news = self._batch_rows("versions", _schema(_VERSION), batch_id, attempt)
        states = self._states_of(detail.where("period is not null"), news, batch_id, attempt)
        self._write(states.select(*self._state_schema.fieldNames()), "states", batch_id, attempt)
        touched = (self._all("states", self._state_schema, batch_id, attempt)
                   .join(news.select("file_path"), "file_path", "left_semi").select(*GROUP).distinct())
        self._judge(staged(touched, "touched-months"), batch_id, attempt)

    def _judge(self, touched: DataFrame, batch_id: int, attempt: str) -> None:
        """Write new versions of the touched practice-months' results and commit the batch."""
        states = self._all("states", self._state_schema, batch_id, attempt).join(touched, GROUP, "left_semi")
        current = (self._all("versions", _schema(_VERSION), batch_id, attempt)
                   .join(states.select("file_path").distinct(), "file_path", "left_semi")
                   .groupBy("file_path").agg(F.max(F.struct("changed_at", "change_id")).alias("_"))
                   .select("file_path", "_.change_id"))
        results = self._results(states.join(current, ["file_path", "change_id"], "left_semi")).withColumn("there", F.lit(True))
        committed = self._committed()
        turn = F.lit(committed.count() if committed is not None else 0).cast("long")
        self._write(touched.join(results, GROUP, "left").withColumn("turn", turn), "results", batch_id, attempt)
        self._write(self.spark.range(1), "commits", batch_id, attempt)

    def start(self) -> None:
        """Take in the tree as the delivery tables give it, unless that was done before."""
        if self.is_committed(FIRST_TREE):
            return
        plan = BillingPlan(self.tables)
        versions = plan.current.select("file_path", F.lit(None).cast("timestamp").alias("changed_at"),
                                       F.col("file_id").alias("change_id"), "source_system", "practice", "readable")
        self._apply(versions, plan.detail, FIRST_TREE)

    def process_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one batch of file changes. Replayed batches and repeated or overtaken changes count for nothing."""
        with self._one_at_a_time:
            self.start()
            if self.is_committed(2 * batch_id):
                return
            order = F.struct("changed_at", "change_id")
            latest = staged(changes.groupBy("file_path").agg(F.max_by(F.struct(*[c for c in changes.columns if c != "file_path"]), order)
                                                             .alias("_")).select("file_path", "_.*"), "changes")
            plan = self._plan(latest.where("not removed"))
            detail = standardize_detail(plan.layouts, changed_rows(latest.where("not removed and headers is not null")))
            kinds = plan.current.select("file_path", "source_system", "practice", "readable")
            versions = latest.select("file_path", "changed_at", "change_id").join(kinds, "file_path", "left")
            self._apply(versions, detail, 2 * batch_id)

    def current(self) -> DataFrame:
        """The result as of the last committed batch."""
        schema = _schema(f"source_system string, practice string, period string, {self.RESULT}, there boolean, turn long")
        rows = self._read("results", schema)
        last = F.max_by(F.struct(*[c for c in schema.fieldNames() if c not in GROUP]), "turn")
        return rows.groupBy(*GROUP).agg(last.alias("_")).where("_.there").select(*GROUP, "_.*").drop("there", "turn")

    def quarantine(self) -> DataFrame:
        """Current eligible files that cannot be decoded, as ``(file_path, source_system, practice)``."""
        last = F.max_by(F.struct("source_system", "practice", "readable"), F.struct("changed_at", "change_id"))
        return (self._read("versions", _schema(_VERSION)).groupBy("file_path").agg(last.alias("_"))
                .where("not _.readable").select("file_path", "_.source_system", "_.practice"))


class LiveReport(LiveMonths):
    """The tolerance report over a changing tree and a ledger that starts empty and fills from a stream."""

    STATE = ", ".join(f"{m.source} {TOTAL_TYPE}" for m in BILLING_MEASURES)

    def __init__(self, spark: SparkSession, tables: BillingTables, state_dir: str, threshold: float = DEFAULT_THRESHOLD):
        super().__init__(spark, tables, state_dir)
        self.report_threshold = threshold
        kinds = {**{m.source: TOTAL_TYPE for m in BILLING_MEASURES}, **{m.diff: TOTAL_TYPE for m in BILLING_MEASURES},
                 **{m.ledger: "decimal(18,2)" for m in BILLING_MEASURES}, **{m.percent: "double" for m in BILLING_MEASURES},
                 "line_id": "long", "has_ledger_row": "boolean"}
        self.columns = ["line_id" if c == "entry_id" else c for c in WIDE_COLUMNS]
        self.RESULT = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in self.columns if c not in GROUP)

    def _file_states(self, detail: DataFrame) -> DataFrame:
        sums = [F.coalesce(F.sum(m.source), F.lit(0)).cast(TOTAL_TYPE).alias(m.source) for m in BILLING_MEASURES]
        return detail.groupBy("file_path", "file_id", *GROUP).agg(*sums)

    def _ledger_of(self, keys: DataFrame) -> DataFrame:
        """The latest line of each of the keys, in one column named as the ledger's key."""
        lines = self._read("ledger_lines", _schema(_LEDGER_LINE)).drop("batch_id", "attempt")
        if self._new_lines is not None:
            lines = lines.unionByName(self._new_lines)
        last = F.max_by(F.struct("line_id", *LEDGER_MEASURES.values()), F.struct("loaded_at", "line_id"))
        return lines.join(keys, LEDGER_KEY, "left_semi").groupBy(LEDGER_KEY).agg(last.alias("_")).select(LEDGER_KEY, "_.*")

    _new_lines: DataFrame | None = None

    def _results(self, states: DataFrame) -> DataFrame:
        totals = states.groupBy(*GROUP).agg(*[F.sum(m.source).cast(TOTAL_TYPE).alias(m.source) for m in BILLING_MEASURES])
        keyed = staged(with_match_key(reconcilable_summary(totals, self.tables.spec)), "touched-totals")
        ledger = self._ledger_of(keyed.select(F.col("Concat_Key").alias(LEDGER_KEY)).distinct())
        return reconcile_tolerance(keyed, ledger, self.report_threshold).select(*self.columns)

    def process_ledger(self, loads: DataFrame, batch_id: int) -> None:
        """Add one batch of ledger lines and judge the practice-months of their keys again."""
        with self._one_at_a_time:
            self.start()
            number, attempt = 2 * batch_id + 1, uuid.uuid4().hex
            if self.is_committed(number):
                return
            lines = loads.where("matchkey is not null").select("line_id", F.col("matchkey").alias(LEDGER_KEY), "loaded_at", *[
                F.col(c.lower()).alias(c) for c in LEDGER_MEASURES.values()])
            self._write(lines, "ledger_lines", number, attempt)
            self._new_lines = self._batch_rows("ledger_lines", _schema(_LEDGER_LINE), number, attempt).drop("batch_id", "attempt")
            months = with_match_key(self._read("states", self._state_schema).select(*GROUP).distinct())
            touched = months.join(self._new_lines, F.col("Concat_Key") == F.col(LEDGER_KEY), "left_semi").select(*GROUP)
            self._judge(staged(touched, "touched-months"), number, attempt)
            self._new_lines = None

    def report(self) -> DataFrame:
        """The wide report, with ``line_id`` for the ledger line."""
        return self.current().select(*self.columns)


class LiveAggregates(LiveMonths):
    """The summary with the aggregate named per system and measure, over a changing tree.

    Each file leaves how often each value occurs, with its first and last row, so
    medians, distinct counts and first values can return to what they were. These
    counts are as many as the rows, so they hold numbers instead of names and lie in
    a table of their own. The state of a file's practice-month only tells which batch
    wrote its counts; a batch works out its months from states and reads the counts once.
    """

    STATE = "batch long"
    COUNTS = f"change_id long, place long, period string, measure string, value {AMOUNT_TYPE}, n long, first_row long, last_row long"
    RESULT = ", ".join(f"{MEASURE_COLUMNS[t]} double" for t in MEASURE_TARGETS)

    def __init__(self, spark: SparkSession, tables: BillingTables, state_dir: str, aggregates: Mapping[str, Mapping[str, str]]):
        check_aggregates(aggregates)
        super().__init__(spark, tables, state_dir)
        self.aggregates = aggregates

    def _states_of(self, detail: DataFrame, news: DataFrame, batch_id: int, attempt: str) -> DataFrame:
        place, counts = F.xxhash64("file_path").alias("place"), _schema(self.COUNTS)
        values = named_measure_values(detail.withColumn("place", place), self.tables.spec, "file_id", "place")
        counted = (values.groupBy(F.col("file_id").alias("change_id"), "place", "period", "measure", F.col("value").cast(AMOUNT_TYPE).alias("value"))
                   .agg(F.count("*").alias("n"), F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row")))
        self._write(counted.select(*counts.fieldNames()), "counts", batch_id, attempt)
        self._new_counts = self._batch_rows("counts", counts, batch_id, attempt)
        return (self._new_counts.select("change_id", "place", "period").distinct()
                .join(news.select("file_path", "change_id", "source_system", "practice", place), ["change_id", "place"])
                .withColumn("batch", F.lit(batch_id).cast("long")))

    def _results(self, states: DataFrame) -> DataFrame:
        file_no = F.dense_rank().over(Window.partitionBy("source_system", "practice").orderBy("file_path"))
        months = staged(states.select(*GROUP, F.col("batch").alias("batch_id"), "change_id", F.xxhash64("file_path").alias("place"),
                                      file_no.alias("file_no")), "current-months")
        counts = self._read("counts", _schema(self.COUNTS)).unionByName(self._new_counts)
        counted = (counts.join(months, ["batch_id", "change_id", "place", "period"])
                   .repartition(*MEASURE_KEYS)  # serves all steps from here on
                   .groupBy(*MEASURE_KEYS, "value")
                   .agg(F.sum("n").alias("n"), F.min(place_number("first_row")).alias("from"), F.max(place_number("last_row")).alias("to")))
        return pick_named_aggregates(counted, self.aggregates)
