"""Change feeds: newest change per key, merges into current tables, table diffs.

A merge classifies every target row and every winning change by the presence
of each side, never by ``coalesce``, so an update that sets a field to NULL is
kept. Sources are deduplicated (one winner per key); all target rows sharing a
key take the winner's values. NULL keys never match a target row.

Plain Parquet tables have no ``MERGE``; callers write the merged rows as a new
version (see ``operators.versioned``). On a catalog whose tables support it,
``DataFrame.mergeInto`` can replace that sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

INSERT = "INSERT"
DELETE = "DELETE"

# Largest measured size of a batch's winners that is broadcast into the merge.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def _action_rank(action: str) -> Column:
    return F.when(F.col(action) == F.lit(INSERT), F.lit(1)).when(F.col(action) == F.lit(DELETE), F.lit(0)).otherwise(F.lit(-1))


def latest_per_key(changes: DataFrame, keys: list[str], time_col: str = "ingestion_time",
                   action_col: str = "action", file_col: str = "file_name") -> DataFrame:
    """The newest change per key: latest time (NULL last), INSERT before DELETE, file name descending.

    Remaining ties are broken by the row's values, so the result is
    deterministic. The winner is a ``max`` over an ordering struct, which Spark
    aggregates map-side before the shuffle: a key changed millions of times
    reaches the reducer as one partial winner per task, never as a whole group.
    NULL keys form one group.
    """
    payload = [c for c in changes.columns if c not in keys]
    rank = _action_rank(action_col) if action_col in changes.columns else F.lit(0)
    order = F.struct(
        F.col(time_col).alias("_t"), rank.alias("_a"), F.col(file_col).alias("_f"),
        F.struct(*[F.col(c) for c in payload]).alias("_row"),
    )
    won = changes.groupBy(*keys).agg(F.max(order).alias("_w"))
    return won.select(*keys, *[F.col("_w._row").getField(c).alias(c) for c in payload]).select(*changes.columns)


def measured_bytes(df: DataFrame) -> int:
    """An upper bound of ``df``'s in-memory size: text bytes plus 16 bytes per other value."""
    sizes = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(16))
        else:
            sizes.append(F.lit(16))
    total = df.agg(F.sum(sum(sizes[1:], sizes[0]) if sizes else F.lit(0))).first()[0]
    return int(total or 0)


# Tasks that share the rows of one place.
PLACE_SLICES = 4


def _merged_in_place(target: DataFrame, net: DataFrame, keys: list[str], action_col: str, place: Column | str) -> DataFrame:
    """``target``'s rows and the winners ``net`` with their ``_outcome``, brought together by ``place`` in one shuffle."""
    cols = target.columns
    changes = net.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in cols], F.col(action_col).alias("_action"), "_unmatched")
    rows = target.select("*", F.lit(None).cast("string").alias("_action"), F.lit(False).alias("_unmatched"))
    if isinstance(place, str):
        dealt = [place]
        # Winners that lie by the key already stay where they are.
        rows = rows.repartition(place).union(changes.repartition(place))
    else:
        # A place is cut into slices, so that several tasks share it.
        dealt = ["_place", "_slice"]
        rows = rows.union(changes).withColumns({"_place": place, "_slice": F.pmod(F.hash(*keys), F.lit(PLACE_SLICES))}).repartition(*dealt)
    same_key = Window.partitionBy(*dict.fromkeys([*dealt, *keys]), "_unmatched")
    is_change = F.col("_action").isNotNull()
    winner = F.when(_null_key(keys), None).otherwise(F.max(F.when(is_change, F.struct("_action", *cols))).over(same_key))
    held = F.when(_null_key(keys), 0).otherwise(F.count_if(~is_change).over(same_key))
    met = rows.select("*", winner.alias("_winner"), held.alias("_held"))
    updated = ~is_change & F.coalesce(F.col("_winner._action") == INSERT, F.lit(False))
    outcome = (F.when(updated, "updated").when(~is_change & F.col("_winner").isNull(), "kept").when(~is_change, "deleted")
               .when((F.col("_action") == INSERT) & (F.col("_held") == 0), "inserted").otherwise("ignored"))
    return met.select(*[F.when(updated, F.col("_winner").getField(c)).otherwise(F.col(c)).alias(c) for c in cols], outcome.alias("_outcome"))


@dataclass
class MergeOutcome:
    """A merge's new table, its counts and the batch's winners.

    ``observation`` collects rows_inserted, rows_updated and rows_deleted while
    ``merged`` is written, so a caller that writes the table gets the counts
    without a second pass; ``counts`` computes them on its own.
    """

    merged: DataFrame
    counts: DataFrame
    winners: DataFrame
    observation: Observation | None = None

    def observed_counts(self) -> dict:
        got = dict(self.observation.get) if self.observation is not None else {}
        got = {k: int(got.get(k) or 0) for k in ("rows_inserted", "rows_updated", "rows_deleted")}
        got["rows_merged"] = got["rows_inserted"] + got["rows_updated"] + got["rows_deleted"]
        return got


def _null_key(keys: list[str]) -> Column:
    return F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)


def net_winners(winners: DataFrame, keys: list[str], run_col: str, action_col: str = "action") -> DataFrame:
    """The winners of successive runs as one batch that leaves the same rows as merging run after run.

    Each key's last winner counts. NULL keys match nothing, so each of their
    winners does. A key that was deleted and came back is a DELETE of the old
    rows and an INSERT that is ``_unmatched``.
    """
    by_run = Window.partitionBy(*keys).orderBy(run_col)
    removed = F.col(action_col) != INSERT
    last = winners.select(
        "*", F.lead(run_col).over(by_run).isNull().alias("_last"), F.max(removed).over(by_run).alias("_emptied"),
    ).filter(F.col("_last") | _null_key(keys))
    back = ~removed & F.col("_emptied")
    parts = F.when(back, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    split = last.withColumn("_unmatched", F.explode(F.when(_null_key(keys), F.array(F.lit(False))).otherwise(parts)))
    action = F.when(back & ~F.col("_unmatched") & ~_null_key(keys), DELETE).otherwise(F.col(action_col))
    return split.withColumn(action_col, action).drop("_last", "_emptied")


def run_counts(target: DataFrame, winners: DataFrame, keys: list[str], run_col: str, action_col: str = "action") -> DataFrame:
    """Per run of ``winners``: the target rows that merging run after run inserts, updates and deletes."""
    chosen = winners.select(*keys, run_col, action_col)
    held = (target.select(*keys).join(chosen.select(*keys).distinct(), keys, "left_semi")
            .groupBy(*[F.col(k).alias(f"_h_{k}") for k in keys]).agg(F.count("*").alias("_held")))
    by_run = Window.partitionBy(*keys).orderBy(run_col)
    inserts = F.col(action_col) == INSERT
    # How many rows the key has when the run begins, from the run before it.
    rows = (F.when(_null_key(keys), 0).when(F.col("_before").isNull(), F.coalesce("_held", F.lit(0)))
            .when(~F.col("_before"), 0).when(F.col("_emptied"), 1).otherwise(F.greatest(F.coalesce("_held", F.lit(0)), F.lit(1))))
    steps = chosen.join(held, [chosen[k] == held[f"_h_{k}"] for k in keys], "left").select(
        *keys, run_col, action_col, "_held", F.lag(inserts).over(by_run).alias("_before"),
        F.max(~inserts).over(by_run.rowsBetween(Window.unboundedPreceding, -1)).alias("_emptied")).withColumn("_rows", rows)
    return steps.groupBy(run_col).agg(
        F.count_if(inserts & (F.col("_rows") == 0)).alias("rows_inserted"),
        F.sum(F.when(inserts, F.col("_rows")).otherwise(0)).alias("rows_updated"),
        F.sum(F.when(~inserts, F.col("_rows")).otherwise(0)).alias("rows_deleted"))


OUTCOMES = ["kept", "updated", "deleted", "inserted", "ignored"]


def merge_changes(target: DataFrame, changes: DataFrame, keys: list[str], deletes: bool = True,
                  action_col: str = "action", broadcast_limit_bytes: int | None = BROADCAST_LIMIT_BYTES,
                  persist_winners: bool = False, run_col: str | None = None, place: Column | str | None = None) -> MergeOutcome:
    """Apply a batch of changes to ``target`` by key.

    Without ``deletes`` only INSERT changes are considered. Matched INSERT
    winners overwrite all non-key columns of every matching target row, NULLs
    included, cast to the target's types; matched DELETE winners remove them;
    unmatched INSERT winners are inserted once; unmatched DELETEs do nothing.

    When the winners' measured size is within ``broadcast_limit_bytes`` they
    are broadcast: the target is streamed through a left join without being
    shuffled, and inserts come from an anti join of the winners with the
    matched keys. Larger batches use a shuffled full outer join. With
    ``place``, one of the keys or a value that follows from them, rows and winners meet where
    that value is dealt instead, whatever their sizes: the table is shuffled
    once, and the merged rows lie by ``place`` for a caller that writes them so.
    ``persist_winners`` keeps the (batch-sized) winners cached for the caller,
    who unpersists them after writing.

    With ``run_col`` the changes are those of successive runs, numbered in that
    column. The result is that of merging one run after another, and
    ``winners`` holds one winner per key and run.
    """
    cols = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    if not deletes:
        changes = changes.filter(F.col(action_col) == F.lit(INSERT))
    if isinstance(place, str):
        # The newest changes are found where their rows lie, so changes are shuffled once too.
        changes = changes.repartition(place)
    winners = latest_per_key(changes, keys if run_col is None else [*keys, run_col], action_col=action_col)
    if persist_winners:
        winners = winners.persist()
    net = winners.withColumn("_unmatched", F.lit(False)) if run_col is None else net_winners(winners, keys, run_col, action_col)
    w = net.select(
        *[F.when(~F.col("_unmatched"), F.col(k).cast(types[k])).alias(f"_j_{k}") for k in keys],
        *[F.col(c).cast(types[c]).alias(f"_w_{c}") for c in cols],
        F.col(action_col).alias("_w_action"), F.lit(True).alias("_w_present"),
    )
    t = target.withColumn("_t_present", F.lit(True))
    cond = [t[k] == w[f"_j_{k}"] for k in keys]

    def classify(joined: DataFrame) -> DataFrame:
        tp = F.col("_t_present").isNotNull()
        wp = F.col("_w_present").isNotNull()
        is_insert = F.col("_w_action") == F.lit(INSERT)
        outcome = (
            F.when(tp & ~wp, F.lit("kept"))
            .when(tp & wp & is_insert, F.lit("updated"))
            .when(tp & wp, F.lit("deleted"))
            .when(wp & is_insert, F.lit("inserted"))
            .otherwise(F.lit("ignored"))
        )
        take_winner = wp & is_insert
        return joined.select(
            *[F.when(take_winner, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
            outcome.alias("_outcome"),
        )

    small = False
    if place is not None:
        classified = _merged_in_place(target, net, keys, action_col, place)
    elif broadcast_limit_bytes is not None:
        small = measured_bytes(w) <= broadcast_limit_bytes
    if place is not None:
        pass
    elif small:
        left = t.join(F.broadcast(w), cond, "left")
        matched = left.filter(F.col("_w_present").isNotNull()).select(
            *[F.col(f"_j_{k}").alias(f"_m_{k}") for k in keys]
        ).distinct()
        unmatched = w.join(
            F.broadcast(matched), [w[f"_j_{k}"] == matched[f"_m_{k}"] for k in keys], "left_anti"
        )
        unmatched = unmatched.select(
            *[F.lit(None).cast(types[c]).alias(c) for c in cols], F.lit(None).cast("boolean").alias("_t_present"),
            *unmatched.columns,
        )
        classified = classify(left.unionByName(unmatched))
    else:
        classified = classify(t.join(w, cond, "full_outer"))
    observation = Observation()
    observed = classified.observe(
        observation,
        F.count_if(F.col("_outcome") == "inserted").alias("rows_inserted"),
        F.count_if(F.col("_outcome") == "updated").alias("rows_updated"),
        F.count_if(F.col("_outcome") == "deleted").alias("rows_deleted"),
    )
    merged = observed.filter(F.col("_outcome").isin("kept", "updated", "inserted")).select(*cols)
    counts = classified.groupBy("_outcome").agg(F.count(F.lit(1)).alias("rows"))
    return MergeOutcome(merged=merged, counts=counts, winners=winners, observation=observation)


def summarize_counts(counts: DataFrame) -> DataFrame:
    """One row: rows_inserted, rows_updated, rows_deleted and rows_merged from a merge's counts."""
    def n(outcome: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_outcome") == outcome, F.col("rows"))), F.lit(0)).cast("bigint")

    return counts.agg(
        n("inserted").alias("rows_inserted"), n("updated").alias("rows_updated"),
        n("deleted").alias("rows_deleted"),
    ).withColumn("rows_merged", F.col("rows_inserted") + F.col("rows_updated") + F.col("rows_deleted"))


def merge_message(changes_consumed: Column, rows_merged: Column) -> Column:
    return F.when(changes_consumed == 0, F.lit("No changes detected in stream.")).otherwise(
        F.concat(F.lit("Merged "), rows_merged.cast("string"), F.lit(" rows."))
    )


def table_changes(before: DataFrame, after: DataFrame, action_col: str = "action") -> DataFrame:
    """Bag difference as a change log: surplus rows of ``before`` DELETE, of ``after`` INSERT.

    NULL equals NULL. An updated row yields a DELETE of its old values and an
    INSERT of its new ones.
    """
    after = after.select(*before.columns)
    return before.exceptAll(after).withColumn(action_col, F.lit(DELETE)).unionByName(
        after.exceptAll(before).withColumn(action_col, F.lit(INSERT))
    )
