"""Alerts that need the recent past of a key, kept as expiring state."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_ALERT = ("scan_id long, ticket_id string, gate string, scanned_at timestamp_ntz, "
          "previous_scan_id long, previous_gate string, previous_scanned_at timestamp_ntz")
_COLUMNS = ["ticket_id", "at", "scan_id", "gate"]


def repeat_entries(scans: DataFrame, hours: int = 24, buckets: int = 512) -> DataFrame:
    """Scans of a ticket that was admitted at another gate at most ``hours`` before.

    ``scans`` is a stream of ``scan_id``, ``ticket_id``, ``gate`` and ``scanned_at`` whose batches
    follow each other in time. Returns each such scan with the latest earlier scan at another gate.

    Tickets are dealt to ``buckets`` groups, as calling Python for each ticket would cost more than the
    work itself. State holds two scans of each recent ticket: the latest, and the latest at any other
    gate. They are dropped once no scan can come within ``hours`` any more. One batch's scans of one
    bucket are sorted together.
    """
    reach = hours * 3_600_000_000

    def run(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        parts = [part[_COLUMNS].assign(new=True) for part in frames]
        if state.exists:
            parts.insert(0, pa.ipc.open_stream(bytes(state.get[0])).read_pandas().assign(new=False))
        rows = pd.concat(parts, ignore_index=True).sort_values(["ticket_id", "at", "scan_id"], ignore_index=True)
        at, place = rows["at"].to_numpy(), np.arange(len(rows))
        ticket, gate = pd.factorize(rows["ticket_id"])[0], pd.factorize(rows["gate"])[0]
        # The latest earlier scan at another gate comes right before the row's run of scans at one gate.
        starts = np.r_[True, (ticket[1:] != ticket[:-1]) | (gate[1:] != gate[:-1])]
        other = np.maximum.accumulate(np.where(starts, place, 0)) - 1
        has_other = (other >= 0) & (ticket[other] == ticket)

        last = np.flatnonzero(np.r_[ticket[1:] != ticket[:-1], True])
        last = last[at[last] + reach >= state.getCurrentWatermarkMs() * 1000]
        recent = pa.Table.from_pandas(rows.loc[np.r_[last, other[last][has_other[last]]], _COLUMNS], preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, recent.schema) as writer:
            writer.write_table(recent)
        state.update((sink.getvalue().to_pybytes(),))
        state.setTimeoutTimestamp((int(at.max()) + reach) // 1000 + 1)

        found = np.flatnonzero(rows["new"].to_numpy() & has_other & (at - at[other] <= reach))
        if len(found):
            scan, previous = rows.iloc[found].reset_index(drop=True), rows.iloc[other[found]].reset_index(drop=True)
            yield pd.DataFrame({
                "scan_id": scan["scan_id"], "ticket_id": scan["ticket_id"], "gate": scan["gate"], "scanned_at": scan["at"].astype("datetime64[us]"),
                "previous_scan_id": previous["scan_id"], "previous_gate": previous["gate"], "previous_scanned_at": previous["at"].astype("datetime64[us]")})

    # State expires by instants: the times as written, read as UTC.
    instant = F.concat(F.col("scanned_at").cast("string"), F.lit("Z")).cast("timestamp")
    timed = (scans.select("scan_id", "ticket_id", "gate", instant.alias("instant")).withColumn("at", F.unix_micros("instant"))
             .withColumn("bucket", F.pmod(F.xxhash64("ticket_id"), F.lit(buckets))))
    return (timed.withWatermark("instant", f"{hours} hours").groupBy("bucket")
            .applyInPandasWithState(run, _ALERT, "admissions binary", "append", GroupStateTimeout.EventTimeTimeout))
