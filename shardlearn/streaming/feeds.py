"""Incrementally pair lines from streaming data and label files.

Lines are buffered in a log. Per-feed state tracks only ranges of line numbers, which determine the lines that are
ready to pair and the earliest log revision to read. The pairing itself then runs as a regular distributed job.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming.state import GroupState

from shardlearn.functions.text import is_blank
from shardlearn.plans.limits import sort_partition_count
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import Output
from shardlearn.plans.tasks import local_table, build_output_schema
from shardlearn.sources.feeds import (
    POWER_MARKET,
    FeedLayout,
    validate_pairs,
    number_lines,
    pivot_sides,
)
from shardlearn.streaming.arrivals import (
    HighWater,
    Intervals,
    arrived_runs,
    current_revision,
    with_state,
)
from shardlearn.streaming.sinks import LiveTable, Log, with_frontiers

FEED = ["feed_id"]
FILE = ["feed_id", "side"]
SIDES = ("data", "label")
PAIR_FIELDS = (
    "pair_pos bigint, measures array<double>, label boolean, reason string, "
    "data_line_no bigint, data_line string, label_line_no bigint, label_line string"
)
# A span is a file's lines ``first`` to ``last``, which follow ``n_paired`` pairs and arrived in revisions >= ``since``.
SPAN_FIELDS = "first bigint, last bigint, n_paired bigint, since bigint"
FILE_STATE = "struct<seen: binary, waiting: binary, marks: binary, bound: bigint>"
FEED_STATE = f"n_paired bigint, data {FILE_STATE}, label {FILE_STATE}"


@dataclass
class _FileState:
    """Per-file state: all line numbers ``seen``, and the non-blank ones from ``bound`` on still ``waiting`` to pair."""

    seen: Intervals = field(default_factory=Intervals)
    waiting: Intervals = field(default_factory=Intervals)
    marks: HighWater = field(default_factory=HighWater)
    bound: int | None = None

    @classmethod
    def restored(
        cls, seen: bytes, waiting: bytes, marks: bytes, bound: int | None
    ) -> _FileState:
        return cls(
            Intervals.from_bytes(seen),
            Intervals.from_bytes(waiting),
            HighWater.from_bytes(marks),
            bound,
        )

    def stored(self) -> tuple:
        return bytes(self.seen), bytes(self.waiting), bytes(self.marks), self.bound

    def receive(self, ranges: pd.DataFrame) -> None:
        non_blank = ranges[ranges["is_filled"]]
        waiting = self.waiting.adding(non_blank["first"], non_blank["last"])
        self.waiting = (
            waiting if self.bound is None else waiting.split_at(self.bound)[1]
        )
        self.seen = self.seen.adding(ranges["first"], ranges["last"])
        self.marks = self.marks.reaching(ranges["last"].max(), current_revision())

    def give_up_on_gaps(self) -> None:
        last_range_end = self.seen.split_at(0)[1].runs[-1:, 1]
        self.seen = self.seen.adding(0 * last_range_end, last_range_end)

    def n_ready(self) -> int:
        return len(self.waiting.split_at(self.seen.next_absent([0])[0])[0])

    def release(self, n_lines: int) -> dict:
        first = self.waiting.member(0)
        last = self.waiting.member(n_lines - 1)
        self.bound, self.waiting = last + 1, self.waiting.split_at(last + 1)[1]
        return {"first": first, "last": last, "since": self.marks.first_revision(first)}


def _update_feed_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new line number ranges into a feed's state and emit the span of each file that is ready to pair."""
    n_paired, *serialised = (
        state.get if state.exists else (0, _FileState().stored(), _FileState().stored())
    )
    files = {
        side: _FileState.restored(*values) for side, values in zip(SIDES, serialised)
    }
    has_ended = False
    for side, ranges in (
        group for chunk in arrivals for group in chunk.groupby("side")
    ):
        if side in files:
            files[side].receive(ranges)
        has_ended |= side == "end"
    for file in files.values() if has_ended else ():
        file.give_up_on_gaps()
    if n_pairs := min(file.n_ready() for file in files.values()):
        feed_fields = {"feed_id": key[0], "n_paired": n_paired}
        yield pd.DataFrame(
            [
                {**feed_fields, "side": side, **file.release(n_pairs)}
                for side, file in files.items()
            ]
        )
    state.update((n_paired + n_pairs, *(file.stored() for file in files.values())))


class _Pairing:
    def __init__(self, line_stream: DataFrame, output: Output, layout: FeedLayout):
        self.output = output
        self.layout = layout
        self.lines = Log(output, "lines", line_stream.schema)
        self.schema = build_output_schema(line_stream, FEED, PAIR_FIELDS)

    def _pair(self, lines: DataFrame) -> DataFrame:
        """Pair non-blank lines, offsetting their positions by the feed's ``n_paired`` existing pairs."""
        n_partitions = sort_partition_count(lines)
        ranked = number_lines(
            lines.select(*FILE, "line_no", "line", "n_paired"), n_partitions
        )
        numbered = ranked.withColumn("row_pos", expr("row_pos + zeroifnull(n_paired)"))
        pairs = pivot_sides(numbered, n_partitions).dropna()
        return validate_pairs(
            pairs.withColumnRenamed("row_pos", "pair_pos"), self.layout
        ).select(*self.schema.names)

    def on_delivery(self, batch_df: DataFrame, spans: DataFrame, revision: int) -> None:
        """Log a micro-batch's lines and write the pairs in ``spans``. A replay skips pairs already written."""
        self.lines.append(batch_df.filter(~is_blank(col("line"))), revision)
        if (min_revision := spans.agg(F.min("since")).first()[0]) is not None:
            recent_lines = Lookup(spans, FILE).join(self.lines.since(min_revision))
            pairs = self._pair(recent_lines.filter("line_no BETWEEN first AND last"))
            existing = self.output.find(f"pairs/revision={revision}", self.schema)
            new_pairs = (
                pairs
                if existing is None
                else pairs.join(existing, [*FEED, "pair_pos"], "left_anti")
            )
            new_pairs.write.mode("append").parquet(
                self.output.path(f"pairs/revision={revision}")
            )

    def published(self) -> DataFrame:
        pairs = self.output.find("pairs", self.schema)
        return (
            local_table(self.output.spark, [], self.schema)
            if pairs is None
            else pairs.drop("revision")
        )

    def so_far(self) -> DataFrame:
        """Return the published pairs plus those that would be flushed if the input ended now."""
        max_line_nos = [F.max(f"{side}_line_no").alias(f"{side}_end") for side in SIDES]
        progress = Lookup(
            self.published()
            .groupBy(*FEED)
            .agg(count("*").alias("n_paired"), *max_line_nos),
            FEED,
        )
        lines = progress.join(self.lines.since(0), "left")
        unpaired = lines.filter(
            "n_paired IS NULL OR line_no > if(side = 'data', data_end, label_end)"
        )
        return self.published().union(self._pair(unpaired))


def pair_feeds(
    data: DataFrame,
    labels: DataFrame,
    output: Output,
    end_of_input: bool,
    layout: FeedLayout = POWER_MARKET,
) -> LiveTable:
    """Append each pair exactly once to the ``pairs`` table. A non-null ``reason`` marks a quarantined pair.

    A gap in ``line_no`` may be a late line, which would shift all later pairs. A line is therefore buffered until its
    counterpart arrives and neither is preceded by a gap. The result also includes provisional pairs after a gap.
    If ``end_of_input`` is set, an end marker for each feed is written to the ``ends`` table, a third stream, to flush
    those pairs. Lines that arrive afterwards but precede a published pair are treated as duplicates.
    """
    spark = output.spark
    end_schema = build_output_schema(data, FEED)
    line_stream = data.withColumn("side", lit("data")).unionByName(
        labels.withColumn("side", lit("label"))
    )
    pairing = _Pairing(line_stream, output, layout)
    if not output.exists("ends"):
        output.write("ends", local_table(spark, [], end_schema))
    end_markers = spark.readStream.schema(end_schema).parquet(output.path("ends"))
    ranges = arrived_runs(
        line_stream.withColumn("is_filled", ~is_blank(col("line"))),
        [*FILE, "is_filled"],
        "line_no",
    )
    events = ranges.union(end_markers.selectExpr(*FEED, "'end'", "false", "0L", "0L"))
    spans = with_state(
        events,
        FEED,
        _update_feed_state,
        build_output_schema(line_stream, FILE, SPAN_FIELDS),
        FEED_STATE,
    )
    writer = with_frontiers(line_stream, spans, output, "pairs", pairing.on_delivery)

    def flush_pending_pairs() -> DataFrame:
        pairing.lines.since(0).select(*FEED).distinct().write.mode("append").parquet(
            output.path("ends")
        )
        return LiveTable(spark, writer, pairing.published).catch_up()

    return LiveTable(
        spark, writer, flush_pending_pairs if end_of_input else pairing.so_far
    )
