"""Monthly payments per department and sector as open data that gives no small group away.

A row that rests on fewer than ``LEAST`` payments is hidden. As the table also holds the totals, a
single hidden amount in a row or column could be worked out from the others, so further amounts
are hidden.

Which ones follows from a graph: departments and sectors are its nodes, with one more node on
either side for the totals, and each row of the table joins its department with its sector. The
hidden rows form a part of that graph, and a hidden amount can be worked out from what is shown
exactly if its row lies on no cycle of hidden rows. Each small row therefore gets a cycle, over
the rows with the fewest payments, and rows that no cycle needs in the end are shown.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.functions.calendar import month_start
from aidlens.plans.series import first_delivery
from aidlens.session import job_folder
from aidlens.sources.catalog import Catalog
from aidlens.sources.store import VersionedTable

LEAST = 3  # payments behind an amount that may be shown

Row = tuple[str | None, str | None]  # department and sector of a row; None stands for all of them
Node = tuple[int, bool, str]


def neighbours(rows: Iterable[Row]) -> dict[Node, list[tuple[Node, Row]]]:
    """The rows at each node, with the node at their other end."""
    found = defaultdict(list)
    for row in rows:
        dep, sector = ((side, code is None, code or "") for side, code in enumerate(row))
        found[dep].append((sector, row))
        found[sector].append((dep, row))
    return found


def off_cycles(rows: Iterable[Row]) -> set[Row]:
    """Those of ``rows`` that lie on no cycle: the branches of a spanning forest that no other row closes."""
    at = neighbours(rows)
    up: dict[Node, tuple[Node, Row] | None] = {}
    depth: dict[Node, int] = {}
    branches, others = set(), {}
    for root in at:
        if root in depth:
            continue
        up[root], depth[root] = None, 0
        reached = [root]
        for node in reached:
            for other, row in at[node]:
                if other not in depth:
                    up[other], depth[other] = (node, row), depth[node] + 1
                    branches.add(row)
                    reached.append(other)
                elif row not in branches:
                    others[row] = (node, other)
    for one, other in others.values():
        while one != other:
            if depth[one] < depth[other]:
                one, other = other, one
            one, row = up[one]
            branches.discard(row)
    return branches


def cheapest_cycle(row: Row, at: dict[Node, list[tuple[Node, Row]]], cost: Mapping[Row, int]) -> list[Row]:
    """The other rows of the cycle through ``row`` with the least total cost."""
    start, goal = neighbours([row])
    came: dict[Node, tuple[Node, Row] | None] = {}
    waiting = [(0, start, None)]
    while goal not in came:
        total, node, via = heappop(waiting)
        if node not in came:
            came[node] = via
            for other, step in at[node]:
                if other not in came and step != row:
                    heappush(waiting, (total + cost[step], other, (node, step)))
    path = []
    while (via := came[goal]) is not None:
        goal, step = via
        path.append(step)
    return path


def hidden_rows(lines: Mapping[Row, int]) -> set[Row]:
    """The rows to hide of one table with its totals, given the number of payments behind each row.

    Every row lies on a cycle with the totals of its department, its sector and the whole table,
    so each small row can be protected.
    """
    at = neighbours(lines)
    small = [row for row, n in lines.items() if n < LEAST]
    cost = dict(lines) | dict.fromkeys(small, 0)
    hidden = dict.fromkeys(small)
    open_rows = off_cycles(hidden)
    for row in small:
        if row in open_rows:
            added = cheapest_cycle(row, at, cost)
            hidden |= dict.fromkeys(added)
            cost |= dict.fromkeys(added, 0)
            open_rows = off_cycles(hidden)
    for row in sorted(hidden.keys() - set(small), key=lambda row: (-lines[row], *neighbours([row]))):
        if row in hidden:
            fewer = {other: None for other in hidden if other != row}
            needless = off_cycles(fewer)
            if needless.isdisjoint(small):
                hidden = {other: None for other in fewer if other not in needless}
    return set(hidden)


def release(facts: DataFrame) -> DataFrame:
    """(month, dep, sector, small, amount) with totals, from payment facts with one row per line.

    Lines without department or sector are left out. Amounts are summed up by Spark; a task then
    gets the finished table of one month, whose size depends on the number of codes only.
    """
    known = facts.where(F.col("dep").isNotNull() & F.col("sector").isNotNull())
    month = month_start(F.col("paid_on")).alias("month")
    cells = known.groupBy(month, "dep", "sector").agg(F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    keys = [F.col(name) for name in ("month", "dep", "sector")]
    totals = cells.groupingSets([keys, keys[:2], keys[::2], keys[:1]], *keys)
    rows = totals.agg(F.sum("n").alias("n"), F.sum("amount").cast("double").alias("amount"))

    def hide(table: pa.Table) -> pa.Table:
        names = list(zip(table["dep"].to_pylist(), table["sector"].to_pylist(), strict=True))
        hidden = hidden_rows(dict(sorted(zip(names, table["n"].to_pylist(), strict=True), key=lambda item: str(item[0]))))
        amount = pc.if_else(pa.array([name in hidden for name in names]), pa.scalar(None, pa.float64()), table["amount"])
        return pa.table({"month": table["month"], "dep": table["dep"], "sector": table["sector"], "small": pc.less(table["n"], LEAST), "amount": amount})

    return rows.groupBy("month").applyInArrow(hide, "month date, dep string, sector string, small boolean, amount double")


def open_data_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the monthly payments per department and sector in place of the earlier release."""
    facts = first_delivery(Catalog(spark, tables_dir).payments(), keep=("paid_on", "dep", "sector", "amount"))
    table = VersionedTable(spark, job_folder(spark, tables_dir, "open_data"))
    table.publish(release(facts))
    return table.read()
