"""Warehouse tables that are updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.operators.daily import (
    DAILY_TOTALS,
    TOTAL_COLUMNS,
    daily_totals,
    means_from_totals,
)
from axlewatch.operators.shipments import STATUS_FIELDS, latest_status
from axlewatch.schemas import DAILY, SHIPMENT, fields_of, record
from axlewatch.sources.keyed import IncrementalAggregateTable
from axlewatch.sources.tables import SourceBatchId

_SHIPMENT_STATUS = record(
    shipment_id="string",
    status=record(event_time="timestamp", **fields_of(SHIPMENT, *STATUS_FIELDS[1:])),
    event_count="long",
)


class DailyTotalsTable(IncrementalAggregateTable):
    """Daily aggregates stored as sums and counts, so late-arriving readings can be merged in."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            DAILY_TOTALS,
            dict.fromkeys(TOTAL_COLUMNS, F.sum),
            "reading_date",
        )

    def add_readings(self, readings: DataFrame, batch_id: SourceBatchId) -> None:
        self.absorb(daily_totals(readings), batch_id)

    def means(self) -> DataFrame:
        """Return the same daily means as a full rebuild, plus each row's `sources`."""
        return (
            self.read().withColumns(means_from_totals()).select(*DAILY.names, "sources")
        )


class ShipmentStatusTable(IncrementalAggregateTable):
    """The latest event and the event count for each shipment."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _SHIPMENT_STATUS, {"status": F.max, "event_count": F.sum}
        )

    def add_events(self, events: DataFrame, batch_id: SourceBatchId) -> None:
        self.absorb(latest_status(events), batch_id)

    def statuses(self) -> DataFrame:
        return self.read().select("shipment_id", "status.*", "event_count")
