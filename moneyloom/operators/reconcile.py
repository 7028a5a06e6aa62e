"""Reconcile ledger rows with each other: genuine repeats, rows that share a time, and transfers between own accounts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyloom.operators import ledger
from moneyloom.sources.layers import materialize, materialize_ranges

TIE_KEYS = ("account_id", "currency", "datetime")
TRANSFER_KEYS = ("account_id", "currency", "amount")
#: Longest time that money is under way between two accounts.
TRANSFER_HOURS = 72


def _ranges_before(ranges: DataFrame, keys: Sequence[str], value: Column) -> Column:
    """``value`` over the earlier ranges of the same key."""
    return value.over(Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1))


# --------------------------------------------------------------------------
# Genuine repeats


def ledger_with_repeats(typed: DataFrame) -> DataFrame:
    """Transactions from overlapping files, each as often as the file that holds it most often.

    Lines equal in account, currency, time, amount and description (nulls
    equal) may be one transaction delivered several times, or several equal
    ones.  A file lists each transaction once, so the file with most such lines
    tells how many there are; of equal ones, the file whose first such line
    comes first in source order.  ``occurrence`` numbers its lines from 1.  Lines
    equal in file and number are copies and count once.
    """
    # Inside a struct, nulls are equal to each other.
    typed = typed.withColumn("_same", F.struct(*ledger.DEDUP_KEY))
    rest = [c for c in typed.columns if c not in (*ledger.SOURCE_ORDER, *ledger.DEDUP_KEY, "_same")]
    line = F.struct("file_name", "line_no")
    found = materialize(typed.groupBy("_same").agg(
        F.min(F.struct(*ledger.SOURCE_ORDER, *rest)).alias("_line"), (F.min(line) != F.max(line)).alias("_several")), "first-lines")
    once = found.where("NOT _several").select("_same.*", "_line.*", F.lit(1).alias("occurrence"))
    # Few transactions have several lines, and only theirs are compared.
    several = typed.join(found.where("_several").select("_same"), ["_same"], "left_semi").drop("_same")
    return once.unionByName(_fullest_files(several))


def _fullest_files(typed: DataFrame) -> DataFrame:
    """Each transaction's lines in the file that has most of them, numbered by ``occurrence``."""
    others = [c for c in typed.columns if c not in ("file_name", "line_no")]
    first = F.min(F.struct("landed_at", *[c for c in others if c != "landed_at"])).alias("_line")
    lines = typed.groupBy("file_name", "line_no").agg(first).select("file_name", "line_no", *[F.col(f"_line.{c}") for c in others])
    lines = materialize(lines.withColumn("_same", F.struct(*ledger.DEDUP_KEY)), "ledger-lines")
    held = lines.groupBy("_same", "file_name").agg(F.count("*").alias("_n"), F.min(F.struct(*ledger.SOURCE_ORDER)).alias("_first"))
    fullest = held.groupBy("_same").agg(F.min(F.struct((-F.col("_n")).alias("n"), "_first")).getField("_first").getField("file_name").alias("file_name"))
    kept = lines.join(materialize(fullest, "fullest-files"), ["_same", "file_name"], "left_semi")

    # A transaction may repeat very often: its lines are numbered range by range.
    seg = materialize_ranges(kept, [F.asc("_same"), F.asc("line_no")], "_seg", "repeat-ranges")
    numbered = seg.withColumn("_place", F.row_number().over(Window.partitionBy("_seg", "_same").orderBy("line_no")))
    ranges = seg.groupBy("_seg", "_same").agg(F.count("*").alias("_n"))
    ranges = ranges.select("_seg", "_same", F.coalesce(_ranges_before(ranges, ["_same"], F.sum("_n")), F.lit(0)).alias("_before"))
    occurrence = (F.col("_before") + F.col("_place")).cast("int").alias("occurrence")
    return numbered.join(ranges, ["_seg", "_same"]).select(*typed.columns, occurrence)


# --------------------------------------------------------------------------
# Order of rows that share a time


def fitting_order(before: Sequence[int | None], after: Sequence[int | None]) -> tuple[str, list[int | None]]:
    """How many orders of some rows fit their balances, and each row's place in the only one.

    A row leads from the balance before it to the balance after it, so an order
    that fits is a trail through all rows in which each starts where the last one
    ended.  It exists where every balance is left as often as it is reached, but
    for the first and the last, and all rows hang together.  It is the only one
    if it doesn't end where it began, comes to no balance three times, and never
    comes to two balances in turns (a, b, a, b): there the parts between could
    change places.
    """
    n = len(after)
    none = "none", [None] * n
    if any(a is None for a in after):
        return none
    # A row with an unknown balance before it can only come first; each has a start of its own.
    starts = [("unknown", k) if b is None else b for k, b in enumerate(before)]
    surplus = Counter(starts)
    surplus.subtract(after)
    ends = sorted(d for d in surplus.values() if d)
    if ends not in ([], [-1, 1]):
        return none
    leaving = defaultdict(list)
    for k, start in enumerate(starts):
        leaving[start].append(k)
    # Follow rows until stuck, then go back to the last balance with rows left.
    at, path, trail = next((b for b, d in surplus.items() if d == 1), starts[0]), [], []
    while True:
        if leaving[at]:
            path.append(leaving[at].pop())
            at = after[path[-1]]
        elif path:
            trail.append(path.pop())
            at = starts[trail[-1]]
        else:
            break
    if len(trail) < n:
        return none
    trail.reverse()
    balances = [starts[trail[0]], *[after[k] for k in trail]]
    visits = Counter(balances)
    if not ends or max(visits.values()) > 2:
        return "several", [None] * n
    met: list = []
    for balance in balances:
        if met and met[-1] == balance:
            met.pop()
        elif visits[balance] == 2:
            met.append(balance)
    if met:
        return "several", [None] * n
    place = {k: p for p, k in enumerate(trail, 1)}
    return "one", [place[k] for k in range(n)]


def _ordered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Orders of neighbouring rows with equal keys; a group may go on in the next batch."""
    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, group in rows.groupby("_tie", sort=False):
            orders, places = fitting_order(*([None if pd.isna(v) else v for v in group[c]] for c in ("_before", "running_balance")))
            parts.append(group.drop(columns=["_tie", "_before"]).assign(orders=orders, position=pd.array(places, "Int32")))
        return pd.concat(parts)

    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        if held and held[0]["_tie"].iloc[0] != batch["_tie"].iloc[0]:
            yield solved(pd.concat(held))
            held = []
        last = batch["_tie"] == batch["_tie"].iloc[-1]
        if not last.all():
            yield solved(pd.concat([*held, batch[~last]]))
            held = []
        held.append(batch[last])
    if held:
        yield solved(pd.concat(held))


def tied_order(cleansed: DataFrame) -> DataFrame:
    """Rows that share account, currency and time, put in order by their running balances.

    ``orders`` tells whether 'one', 'several' or 'none' of their orders fits;
    ``position`` counts from 1 in the only fitting one.  Rows equal in amount and
    balance can change places, so they have several.  Rows alone at their time
    are left out.  The rows of one time are compared in one task.
    """
    tie = Window.partitionBy(*TIE_KEYS)
    tied = cleansed.where(F.col("datetime").isNotNull()).withColumn("_rows", F.count("*").over(tie)).where("_rows > 1")
    columns = ["file_name", "line_no", *TIE_KEYS, "amount", "running_balance"]
    rows = tied.select(*columns, (F.col("running_balance") - F.col("amount")).cast("decimal(20,4)").alias("_before"),
                       F.concat_ws(" ", *TIE_KEYS).alias("_tie")).sortWithinPartitions(*TIE_KEYS)
    schema = rows.select(*columns).schema.add("orders", "string").add("position", "integer")
    return rows.mapInPandas(_ordered, schema)


# --------------------------------------------------------------------------
# Rows without a time


def placed_undated(cleansed: DataFrame) -> DataFrame:
    """Rows without a time, and the gap in the running balance that each one exactly fills.

    A gap lies between two neighbouring dated rows whose balances don't follow
    from each other.  An undated row fits if the balance before it is that of the
    earlier row, and the balance after it is the one that the later row starts from.
    ``gaps`` counts those it fits.  ``earliest`` and ``latest`` are set where it
    fits one gap and no other undated row fits that gap.  A row without an amount or
    a balance fits nothing.
    """
    ends = [*ledger.ACCOUNT_KEYS, "_from", "_to"]

    def exact(value: Column) -> Column:
        return value.cast("decimal(20,4)")

    gaps = ledger.balance_gaps(cleansed).select(
        *ledger.ACCOUNT_KEYS, exact(F.col("previous.balance")).alias("_from"), exact(F.col("running_balance") - F.col("amount")).alias("_to"),
        F.col("previous.datetime").alias("_after"), F.col("datetime").alias("_before"))
    # Gaps and rows are counted by their balances, so rows that fit many gaps are not paired with each.
    gaps = gaps.groupBy(*ends).agg(F.count("*").alias("_gaps"), F.min("_after").alias("_after"), F.min("_before").alias("_before"))
    undated = cleansed.where("datetime IS NULL").withColumns({"_from": exact(F.col("running_balance") - F.col("amount")), "_to": exact(F.col("running_balance"))})
    rivals = undated.where("_from IS NOT NULL").groupBy(*ends).agg(F.count("*").alias("_rows"))
    found = undated.join(gaps.join(rivals, ends), ends, "left")
    alone = (F.col("_gaps") == 1) & (F.col("_rows") == 1)
    return found.select(
        "file_name", "line_no", *ledger.ACCOUNT_KEYS, "amount", "running_balance", F.coalesce("_gaps", F.lit(0)).cast("bigint").alias("gaps"),
        F.when(alone, F.col("_after")).alias("earliest"), F.when(alone, F.col("_before")).alias("latest"))


# --------------------------------------------------------------------------
# Transfers between own accounts


def matched_transfers(outgoing: DataFrame, incoming: DataFrame, hours: int = TRANSFER_HOURS) -> DataFrame:
    """Pairs of an outgoing and an incoming transfer of one amount, the closest in time first.

    Both tables have ``account_id``, ``currency``, ``amount``, ``datetime``,
    ``file_name`` and ``line_no``, none of them null.  Of all pairs in which the money
    arrives within ``hours``, the one with the shortest time is taken, then the
    shortest among rows not yet used, and so on; equal times are decided by the
    file and line of the outgoing, then of the incoming row.

    Taking the closest pair again and again is what matching brackets does: in
    order of time an outgoing row opens and an incoming one closes, and each
    closes what was opened last.  A running sum gives every row its depth, and
    at each depth openings and closings alternate.  So two passes over stored
    ranges of the ordered rows find all pairs, however many one key has.
    """
    keys = list(TRANSFER_KEYS)
    columns = [*keys, "datetime", "file_name", "line_no"]
    rows = outgoing.select(*columns, F.lit(1).alias("_step")).union(incoming.select(*columns, F.lit(-1).alias("_step")))
    # Of outgoing rows with one time, the first in file order must be opened last.
    opens = F.col("_step") == 1
    order = [F.asc("datetime"), F.desc("_step"), F.desc(F.when(opens, F.col("file_name"))), F.desc(F.when(opens, F.col("line_no"))), F.asc("file_name"), F.asc("line_no")]
    seg = materialize_ranges(rows, [*[F.asc(k) for k in keys], *order], "_seg", "transfer-ranges")
    seg = seg.withColumns({
        "_place": F.row_number().over(Window.partitionBy("_seg", *keys).orderBy(*order)),
        "_sum": F.sum("_step").over(Window.partitionBy("_seg", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)),
    })
    ranges = seg.groupBy("_seg", *keys).agg(F.sum("_step").alias("_sum_of_range"))
    ranges = ranges.select("_seg", *keys, F.coalesce(_ranges_before(ranges, keys, F.sum("_sum_of_range")), F.lit(0)).alias("_start"))
    depth = F.col("_start") + F.col("_sum") + F.when(opens, 0).otherwise(1)
    row = F.struct("_step", F.col("datetime").alias("sent_at"), F.col("file_name").alias("out_file_name"), F.col("line_no").alias("out_line_no"))
    deep = materialize(seg.join(ranges, ["_seg", *keys]).select("_seg", "_place", *columns, "_step", depth.alias("_depth"), row.alias("_row")), "transfer-depths")

    level = [*keys, "_depth"]
    before = F.lag("_row").over(Window.partitionBy("_seg", *level).orderBy("_place"))
    last = deep.groupBy("_seg", *level).agg(F.max_by("_row", "_place").alias("_last"))
    last = last.select("_seg", *level, F.lag("_last").over(Window.partitionBy(*level).orderBy("_seg")).alias("_earlier"))
    pairs = deep.withColumn("_before", before).where("_step = -1").join(last, ["_seg", *level])
    pairs = pairs.withColumn("_out", F.coalesce("_before", "_earlier")).where("_out._step = 1")
    pairs = pairs.where(F.col("datetime") <= F.col("_out.sent_at") + F.expr(f"INTERVAL {int(hours)} HOURS"))
    return pairs.select(
        *keys, "_out.sent_at", F.col("datetime").alias("received_at"), "_out.out_file_name", "_out.out_line_no",
        F.col("file_name").alias("in_file_name"), F.col("line_no").alias("in_line_no"))
