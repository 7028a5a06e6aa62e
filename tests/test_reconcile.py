"""Repeats, ties and transfers against hand-worked cases and versions that try everything."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import permutations

from moneyloom.operators import ledger, reconcile

NOON = dt.datetime(2025, 2, 1, 12)
RAW = "account_id long, currency string, transaction_datetime string, amount string, description string, running_balance string, landed_at timestamp_ntz, file_name string, line_no long"


def _line(file: str, line: int, text: str, landed: int = 0, amount: str | None = "-5", balance: str = "1") -> tuple:
    return 7, "GBP", "01-02-2025 12:00:00.0", amount, text, balance, NOON + dt.timedelta(days=landed), file, line


def test_equal_purchases_in_one_file_stay_and_second_loads_add_none(spark):
    lines = [_line("a", 1, "x"), _line("a", 2, "x"), _line("a", 1, "x", 3), _line("b", 9, "x", -1), _line("b", 4, "y", -1), _line("a", 3, "y"), _line("c", 1, None, amount=None), _line("c", 2, None, amount=None)]
    want = {("x", 1, "a", 1), ("x", 2, "a", 2), ("y", 1, "b", 4), (None, 1, "c", 1), (None, 2, "c", 2)}
    for given in (lines, lines + lines):
        rows = reconcile.ledger_with_repeats(ledger.type_statement_lines(spark.createDataFrame(given, RAW).repartition(3))).collect()
        assert {(r.description, r.occurrence, r.file_name, r.line_no) for r in rows} == want and len(rows) == len(want)


def test_fitting_order_equals_trying_all_orders():
    draw = random.Random(3)
    seen = set()
    for _ in range(6000):
        n = draw.randint(2, 6)
        if draw.random() < 0.7:  # a true trail, shuffled
            balances = [draw.randint(0, 6) for _ in range(n + 1)]
            rows = list(zip(balances, balances[1:]))
            draw.shuffle(rows)
        else:
            rows = [(draw.randint(0, 3), draw.randint(0, 3)) for _ in range(n)]
        if draw.random() < 0.2:
            rows[0] = draw.choice([(None, rows[0][1]), (None, None)])
        fits = [p for p in permutations(range(n)) if all(rows[b][0] is not None and rows[b][0] == rows[a][1] for a, b in zip(p, p[1:]))]
        orders, places = reconcile.fitting_order(*zip(*rows))
        assert orders == ("none" if not fits else "one" if len(fits) == 1 else "several"), rows
        assert places == ([fits[0].index(k) + 1 for k in range(n)] if len(fits) == 1 else [None] * n)
        seen.add((orders, n))
    assert len(seen) == 15


def test_long_tie_is_put_in_order(spark):
    """Made-up day of 30,000 rows under one time, spread over several batches."""
    balance, rows = 0, []
    for k in range(30_000):
        amount = k + 1
        balance += amount
        rows.append(("f", k, 1, "GBP", NOON, Decimal(amount), Decimal(balance)))
    random.Random(1).shuffle(rows)
    rows += [("g", 1, 1, "GBP", NOON + dt.timedelta(1), Decimal(1), Decimal(1)), ("g", 2, 2, "GBP", NOON, Decimal(-10), Decimal(90)), ("g", 3, 2, "GBP", NOON, Decimal(-5), Decimal(85))]
    schema = "file_name string, line_no long, account_id long, currency string, datetime timestamp_ntz, amount decimal(18,4), running_balance decimal(18,4)"
    found = reconcile.tied_order(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 30_002 and all(r.orders == "one" for r in found)
    assert all(r.position == (r.line_no + 1 if r.file_name == "f" else r.line_no - 1) for r in found)


def _closest_first(sent: list[tuple], received: list[tuple], hours: int) -> set[tuple]:
    pairs = sorted((i[3] - o[3], o[4:], i[4:], o, i) for o in sent for i in received if o[:3] == i[:3] and dt.timedelta(0) <= i[3] - o[3] <= dt.timedelta(hours=hours))
    used, out = set(), set()
    for _, o_line, i_line, o, i in pairs:
        if ("o", o_line) not in used and ("i", i_line) not in used:
            used |= {("o", o_line), ("i", i_line)}
            out.add((*o_line, *i_line))
    return out


def test_transfers_equal_taking_the_closest_pair_first(spark):
    schema = "account_id long, currency string, amount decimal(18,4), datetime timestamp_ntz, file_name string, line_no long"
    draw = random.Random(8)
    def rows(n: int) -> list[tuple]:
        # Few amounts and whole hours make many ties; the first account holds most rows.
        return [(draw.choice([1, 1, 1, 2]), "GBP", Decimal(draw.choice([100, 100, 200])), NOON + dt.timedelta(hours=draw.choice([draw.randint(0, 60), 12 * draw.randint(0, 60)])),
                 draw.choice("abc"), k) for k in range(n)]
    for sizes in ((300, 250), (40, 400), (5, 0)):
        sent, received = rows(sizes[0]), rows(sizes[1])
        found = reconcile.matched_transfers(spark.createDataFrame(sent, schema), spark.createDataFrame(received, schema)).collect()
        got = {(r.out_file_name, r.out_line_no, r.in_file_name, r.in_line_no) for r in found}
        assert got == _closest_first(sent, received, 72) and len(found) == len(got)
        assert all(r.sent_at <= r.received_at for r in found)


def test_only_transactions_with_several_lines_are_compared(spark, monkeypatch):
    compare, given = reconcile._fullest_files, []
    monkeypatch.setattr(reconcile, "_fullest_files", lambda typed: given.append(typed) or compare(typed))
    lines = [_line("a", 1, "once"), _line("a", 1, "once", 3), _line("a", 2, "twice"), _line("a", 3, "twice")]
    rows = reconcile.ledger_with_repeats(ledger.type_statement_lines(spark.createDataFrame(lines, RAW))).collect()
    assert len(rows) == 3 and {r.description for r in given[0].collect()} == {"twice"}
