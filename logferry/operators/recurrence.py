"""Exact stateful fold over each group's ordered events, parallelized even for a single hot key.

Window functions can't express a state that depends on its previous value, so events are folded with
`aggregate`, one slice (see `OrderedGroups`) at a time. A small group is one slice and needs one
pass. The slices of a large group are folded speculatively in parallel from estimated start states.
Each pass adds more of these trials until they form a contiguous path from the group's initial
state, so the result is bit-for-bit identical to a sequential run.

A state that converges regardless of its start, as moving averages and clamped sizes do on noisy
input, needs one pass. A constant state needs two, and a periodic state needs a number logarithmic
in the slice count. Only a state that never repeats takes one pass per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logferry.frames import repartition_if_small, with_column_no_pushdown
from logferry.operators.ordered import SLICE_COLUMN, OrderedGroups
from logferry.sources.scratch import checkpoint, materialize

# Maps (state struct, event struct) to the next state struct.
Transition = Callable[[Column, Column], Column]
# Maps (state struct, event struct) to a numeric value to sum.
Measure = Callable[[Column, Column], Column]

# Appending to an array copies it, so the history is built in chunks of this many events.
_RUN_LENGTH = 128
# The initial estimate of a slice's end state folds only this many trailing events.
_WARM_UP_EVENTS = 4096


@dataclass(frozen=True)
class Recurrence:
    """Events stored as one row per slice, with the group's `keys` and a sorted `events` array.

    Attributes:
        whole: The groups that fit in a single slice.
        parts: The slices of the large groups, checkpointed; None if there are no such groups.
    """

    keys: tuple[str, ...]
    whole: DataFrame
    parts: DataFrame | None = None

    @classmethod
    def over(
        cls, events: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Recurrence:
        """Collect deduplicated events into slices. An event consists of all non-key columns."""
        groups = OrderedGroups.of(events, keys, order)
        event = F.struct(
            *order, *(c for c in events.columns if c not in (*keys, *order))
        )
        slices = groups.per_slice(F.sort_array(F.collect_set(event)).alias("events"))
        if not groups.is_split:
            return cls(groups.keys, repartition_if_small(slices, *keys))
        is_unsplit = F.col(SLICE_COLUMN).isNull()
        return cls(
            groups.keys,
            slices.filter(is_unsplit),
            checkpoint(slices.filter(~is_unsplit)),
        )

    def with_group_columns(self, table: DataFrame) -> Recurrence:
        """Left-join a table with at most one row per group, such as saved states."""
        return self._map(lambda slices: slices.join(table, list(self.keys), "left"))

    def for_each(self, variants: Column, key: str) -> Recurrence:
        """Replicate every group once per struct in the `variants` array.

        The struct fields become columns, and the field named by `key` joins the grouping keys.
        """
        expanded = self._map(lambda slices: slices.select("*", F.inline(variants)))
        return replace(expanded, keys=(*self.keys, key))

    def final(self, start: Column, transition: Transition) -> DataFrame:
        """Return one row per group, with its final `state`, `n_events` and `last_event`."""
        last_slices = self._settled(start, transition).filter("is_last")
        last_slices = last_slices.withColumn("last_event", F.element_at("events", -1))
        state = F.aggregate("events", "start", transition)
        return with_column_no_pushdown(last_slices, "state", state).drop(
            SLICE_COLUMN, "events", "start", "is_last"
        )

    def history(self, start: Column, transition: Transition) -> DataFrame:
        """Return one row per event: the keys, the `event`, and the states `before` and `after`."""
        chunks = F.transform(
            F.sequence(F.lit(1), F.size("events"), F.lit(_RUN_LENGTH)),
            lambda start_index: F.slice("events", start_index, _RUN_LENGTH),
        )
        rows = self._settled(start, transition).select(
            *self.keys, chunks.alias("event"), F.col("start").alias("before")
        )
        chunk_states = self._unroll(
            rows, lambda state, chunk: F.aggregate(chunk, state, transition)
        )
        return self._unroll(chunk_states, transition)

    def totals(
        self, start: Column, transition: Transition, **measures: Measure
    ) -> DataFrame:
        """Sum each measure per group, evaluating it on every event and the state before it."""

        def accumulate(acc: Column, event: Column) -> Column:
            state = acc["state"]
            sums = (
                (acc[name] + F.coalesce(measure(state, event), F.lit(0.0))).alias(name)
                for name, measure in measures.items()
            )
            return F.struct(transition(state, event).alias("state"), *sums)

        initial_acc = F.struct(
            F.col("start").alias("state"), *(F.lit(0.0).alias(n) for n in measures)
        )
        slices = self._settled(start, transition)
        slice_totals = with_column_no_pushdown(
            slices, "tally", F.aggregate("events", initial_acc, accumulate)
        )
        return slice_totals.groupBy(*self.keys).agg(
            *(F.sum(f"tally.{n}").alias(n) for n in measures)
        )

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Recurrence:
        parts = None if self.parts is None else transform(self.parts)
        return replace(self, whole=transform(self.whole), parts=parts)

    def _settled(self, start: Column, transition: Transition) -> DataFrame:
        """Return all slices with their exact `start` state, `is_last` and cumulative `n_events`."""
        unsplit = self.whole.withColumns(
            {
                "start": start,
                "is_last": F.lit(True),
                "n_events": F.size("events").cast("bigint"),
            }
        )
        if self.parts is None:
            return unsplit
        start_states = self._agreed_starts(start, transition)
        return unsplit.unionByName(
            self.parts.join(start_states, [*self.keys, SLICE_COLUMN])
        )

    def _agreed_starts(self, start: Column, transition: Transition) -> DataFrame:
        """Resolve the start states of split groups' slices by folding until the trials converge."""
        slice_key = [*self.keys, SLICE_COLUMN]
        parts = self.parts.withColumns({"opening": start, "length": F.size("events")})

        def fold_slices(slices: DataFrame, pass_no: int) -> DataFrame:
            end_state = F.aggregate("events", "start", transition).alias("end")
            pass_column = F.lit(pass_no).alias("pass_no")
            return slices.select(
                *slice_key, "opening", "length", pass_column, "start", end_state
            )

        # Pass 0 folds only each slice's tail, so its end states are estimates, not valid results.
        tail = F.slice(
            "events", -F.least("length", F.lit(_WARM_UP_EVENTS)), _WARM_UP_EVENTS
        )
        warm_up = fold_slices(
            parts.withColumns({"events": tail, "start": F.col("opening")}), 0
        )
        trials = materialize(warm_up, "recurrence-trials")
        path = trials.filter(F.col(SLICE_COLUMN) == 0)
        for pass_no in count(1):
            propagated_starts = trials.select(
                *self.keys, F.col(SLICE_COLUMN) + 1, "end"
            )
            evaluated_starts = trials.filter("pass_no > 0").select(*slice_key, "start")
            pending_starts = (
                path.select(*slice_key, "start")
                .union(propagated_starts)
                .subtract(evaluated_starts)
            )
            new_trials = fold_slices(parts.join(pending_starts, slice_key), pass_no)
            trials = materialize(trials.union(new_trials), "recurrence-trials")
            path = materialize(self._follow(trials), "recurrence-path")
            if path.filter(~F.col("is_tried")).isEmpty():
                break

        window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        is_last = F.lead(SLICE_COLUMN).over(window).isNull().alias("is_last")
        n_events = F.sum("length").over(window).alias("n_events")
        return path.select(*slice_key, "start", is_last, n_events)

    def _follow(self, trials: DataFrame) -> DataFrame:
        """Chain the trials from each group's initial state to derive every slice's `start` state.

        `is_tried` is true if the slice has already been fully folded from that state.
        """
        fields = trials.schema["start"].dataType.names

        def lookup_end_state(state: Column, part: Column) -> Column:
            matches = F.filter(
                part.trials, lambda trial: (trial.pass_no > 0) & (trial.start == state)
            )
            return F.get(matches, 0).end

        def estimate_end_state(state: Column, part: Column) -> Column:
            # If the latest trial left a field unchanged, assume the slice passes any value through.
            latest = F.array_max(part.trials)
            estimates = (
                F.when(latest.end[f] != latest.start[f], latest.end[f])
                .otherwise(state[f])
                .alias(f)
                for f in fields
            )
            return F.coalesce(lookup_end_state(state, part), F.struct(*estimates))

        groups = (
            trials.groupBy(*self.keys, "opening", SLICE_COLUMN, "length")
            .agg(F.collect_list(F.struct("pass_no", "start", "end")).alias("trials"))
            .groupBy(*self.keys, "opening")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(SLICE_COLUMN, "length", "trials"))
                ).alias("events")
            )
        )
        steps = Recurrence(self.keys, groups).history(
            F.col("opening"), estimate_end_state
        )
        is_tried = (
            lookup_end_state(F.col("before"), F.col("event"))
            .isNotNull()
            .alias("is_tried")
        )
        start = F.col("before").alias("start")
        return steps.select(
            *self.keys, f"event.{SLICE_COLUMN}", "event.length", start, is_tried
        )

    def _unroll(self, rows: DataFrame, transition: Transition) -> DataFrame:
        """Explode the `event` array into one row per element, with states folded from `before`."""
        states = F.aggregate(
            "event",
            F.array("before"),
            lambda acc, event: F.concat(
                acc, F.array(transition(F.element_at(acc, -1), event))
            ),
        )
        steps = F.transform(
            "event",
            lambda event, i: F.struct(
                event.alias("event"),
                F.col("states")[i].alias("before"),
                F.col("states")[i + 1].alias("after"),
            ),
        )
        return with_column_no_pushdown(rows, "states", states).select(
            *self.keys, F.inline(steps)
        )
