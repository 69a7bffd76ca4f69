"""Money that leaves one account of a household and arrives in another.

Outflows choose in turn, by date and line, each the earliest arrival of the same amount in another
account within a few days.  As both sides prefer the earlier partner, going through the arrivals and
giving each to the longest-waiting outflow that fits leads to the same pairs.  That needs one sorted
pass which remembers the outflows of the last days only, however often an amount occurs.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LAG_DAYS = 5
PAIRS = "export_id bigint, line_no bigint, arrival_line_no bigint, arrival_account string, lag_days int"


def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows sorted by household, size, day, arrivals after outflows, and line."""
    group, waiting = None, {}
    for batch in batches:
        found = []
        for household, size, day, arrives, line, export, account in batch.itertuples(index=False, name=None):
            if (household, size) != group:
                group, waiting = (household, size), defaultdict(deque)
            if not arrives:
                waiting[account].append((day, line, export))
                continue
            for queue in waiting.values():
                while queue and queue[0][0] < day - MAX_LAG_DAYS:
                    queue.popleft()
            first = min(((queue[0], name) for name, queue in waiting.items() if queue and name != account), default=None)
            if first:
                (left, out_line, out_export), name = first
                waiting[name].popleft()
                found.append((out_export, out_line, line, account, day - left))
        yield pd.DataFrame(found, columns=[part.split(" ")[0] for part in PAIRS.split(", ")])


def transfer_matches(ledger: DataFrame, deduped: DataFrame) -> DataFrame:
    """Outgoing transfers, and spending that arrived in another account, with the arrival that fits.

    Arrivals are looked for in all accounts of the snapshot, tracked or not.  Sizes that only ever leave
    or only ever arrive, such as those of most purchases, stay out of the sort.
    """
    day, columns = F.unix_date(F.to_date("txn_ts")).alias("day"), ["line_no", "export_id", "account"]
    outflows = ledger.where(F.col("flow").isin("expense", "transfer_out"))
    left = outflows.select("household_id", (-F.col("amount")).alias("size"), day, F.lit(False).alias("arrives"), *columns)
    came = deduped.where("amount > 0 and txn_ts is not null and account is not null")
    came = came.select("household_id", F.col("amount").alias("size"), day, F.lit(True).alias("arrives"), *columns)
    same = ["household_id", "size"]
    both = left.join(came.select(*same), same, "left_semi").union(came.join(left.select(*same), same, "left_semi"))
    # As text the sizes stay exact and cheap in Python.
    rows = both.withColumn("size", F.col("size").cast("string")).repartition(*same)
    rows = rows.sortWithinPartitions(*same, "day", "arrives", "line_no")
    pairs = rows.mapInPandas(paired, PAIRS)
    return outflows.join(pairs, ["export_id", "line_no"], "left").where(
        (F.col("flow") == "transfer_out") | F.col("arrival_line_no").isNotNull()
    ).select(
        "household_id", "export_id", "line_no", "flow", "month", "amount", "arrival_line_no", "arrival_account", "lag_days"
    )
