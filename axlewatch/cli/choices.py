"""Mappings from the --kind, --watcher and --subject choices to schemas and streaming jobs."""

from functools import partial

from axlewatch.schemas import READING, SHIPMENT
from axlewatch.sources.tables import FileTable
from axlewatch.sources.warehouse import DailyTotalsTable
from axlewatch.streaming import alerts, ingest, scoring, shipments

MESSAGE_SCHEMAS = {"readings": READING, "shipments": SHIPMENT}

# Streaming jobs that need no model, as (start function, sink factory).
WATCH_JOBS = {
    "quarantine": (ingest.quarantine_messages, ingest.ValidationSinks.in_folder),
    "distinct": (
        ingest.drop_redeliveries,
        partial(FileTable, schema=ingest.TIMESTAMPED_READING),
    ),
    "daily-table": (ingest.update_daily_table, DailyTotalsTable),
    "latest-state": (ingest.update_vehicle_states, ingest.vehicle_state_table),
    "silences": (
        alerts.report_silences,
        partial(FileTable, schema=alerts.INACTIVITY_ALERT),
    ),
    "dashboard": (
        alerts.summarize_fleet,
        partial(FileTable, schema=alerts.FLEET_MINUTE),
    ),
    "shipments": (
        shipments.archive_shipments,
        partial(FileTable, schema=shipments.ARCHIVED_SHIPMENT),
    ),
    "shipment-risk": (shipments.update_hourly_risk, shipments.hourly_risk_table),
}

# Streaming jobs that apply a model, as (start function, output schema).
SCORERS = {
    "readings": (scoring.score_readings, scoring.READING_PREDICTION),
    "windows": (scoring.score_window_means, scoring.WINDOW_PREDICTION),
    "alerts": (alerts.confirm_alerts, alerts.CHECKED_ALERT),
}

# Scoring jobs that can switch to a newly promoted model without a restart.
PROMOTED_MODEL_SCORERS = {
    "readings": (scoring.score_with_promoted, scoring.VERSIONED_PREDICTION),
    "windows": (
        scoring.score_windows_with_promoted,
        scoring.VERSIONED_WINDOW_PREDICTION,
    ),
}
