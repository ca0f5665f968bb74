"""Generate a small dataset of unusual rows, ties and boundary cases.

All rows are synthetic. Malformed payloads, request bodies and CSV lines are intentional.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from axlewatch.models.registry import VERSION, VERSIONED_TREE
from axlewatch.schemas import CSV_LINE, FEATURES, MESSAGE, READING, REQUEST, SHIPMENT
from tests import textbook_forest
from tests.support import NAN, encode_payload

MIDNIGHT = datetime(2025, 3, 1, tzinfo=timezone.utc)
BUSY_VEHICLE = "unit-000000"

_VEHICLE_IDS = [BUSY_VEHICLE] * 5 + [
    "van",
    "VAN",
    "007",
    "7",
    "a/b=c %20",
    "grüße",
    "é" * 150,
    None,
]
_BAD_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025",
    "2025-2-3",
    "2025-02-30T10:00:00",
    "2025-02-10T25:00:00",
    "2025-02-10T10:00",
    "2025-02-10T10:00:00 CET",
    "2025-02-10x",
    "2025-02-10",
    "2000-01-01T00:00:03",
]
_BAD_JSON = [
    None,
    "",
    " ",
    "null",
    "3",
    "[]",
    '[{"rpm": 1}]',
    '{"vehicle_id": "van", ',
    "{}",
    "no",
]
_BAD_VALUES = [None, "3", "hot", "", True, [1], {"a": "b"}, 1.5, 2**31, "NaN"]
_CSV_LINES = [
    "temperature,vibration,rpm,is_anomaly",
    "",
    ",,,",
    "85.5,1.25,2140,0",
    "-1,007,2140.0,1.00",
    "85,1,2140.5,0",
    "85,1,2147483648,0",
    "85,1,-2147483648,",
    " 85,1,2,0",
    "1e3,1,2,0",
    "NaN,1,2,0",
    "٨٥,1,2,0",
    "85;1;2;0",
    "85,1,2",
    "85,1,2,0,",
]


def write(output_dir: Path, empty: bool = False, seed: int = 7) -> None:
    generator = _FleetDataGenerator(seed)
    tables = {
        "raw_readings": (READING, generator.archive()),
        "sensor_messages": (MESSAGE, generator.sensor_topic()),
        "features": (FEATURES, generator.features()),
        "feature_csv_lines": (CSV_LINE, generator.csv_lines()),
        "predict_requests": (REQUEST, generator.requests()),
        "shipment_events": (SHIPMENT, generator.shipment_history()),
        "shipment_messages": (MESSAGE, generator.shipment_topic()),
    }
    if empty:
        tables = {name: (schema, []) for name, (schema, _) in tables.items()}
    versions, trees = _make_model_records()
    tables.update(
        model_versions=(VERSION, versions), model_trees=(VERSIONED_TREE, trees)
    )
    for name, (schema, rows) in tables.items():
        generator.shuffle(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_model_records() -> tuple[list[dict], list[dict]]:
    """Build non-consecutive model versions where the highest is not the last registered."""
    versions, trees = [], []
    for version, days_ago, n_rows in ((2, 20, 3), (5, 5, 40), (11, 10, 300)):
        points = np.random.default_rng(version).uniform(
            [70, 0, 500], [120, 5, 6000], (n_rows, 3)
        )
        forest = textbook_forest.fit_forest(points, version, trees=10)
        versions.append(
            {
                "model_version": version,
                "registered_at": MIDNIGHT - timedelta(days=days_ago),
                "contamination": 0.05,
                "sample_size": min(n_rows, 256),
                "threshold": round(
                    float(
                        np.median(
                            textbook_forest.compute_anomaly_scores(forest, points)
                        )
                    ),
                    4,
                ),
            }
        )
        for tree_no, nodes in enumerate(forest):
            trees.append(
                {"model_version": version, "tree_no": 3 * tree_no, "nodes": nodes}
            )
    return versions, trees


class _FleetDataGenerator(random.Random):
    def sometimes(self, edge_cases: list, default, probability: float = 0.08):
        return self.choice(edge_cases) if self.random() < probability else default

    def near(self, time: datetime) -> datetime:
        """Jitter `time`, favouring window boundaries and whole minutes, +/- one microsecond."""
        seconds = self.choice(
            [5 * self.randint(-4, 4), 60 * self.randint(-3, 3), self.random()]
        )
        return time + timedelta(
            seconds=seconds, microseconds=self.choice([-1, 0, 0, 1])
        )

    def clock(self, time: datetime) -> str | None:
        naive_iso = time.replace(tzinfo=None).isoformat()
        zones = [timezone(timedelta(minutes=minutes)) for minutes in (330, -210)]
        variants = [f"{naive_iso}Z", f" {naive_iso} ", naive_iso.replace("T", " ")]
        variants += [time.astimezone(zone).isoformat() for zone in zones]
        return self.sometimes(_BAD_TIMESTAMPS, self.sometimes(variants, naive_iso, 0.3))

    def measures(self) -> dict:
        vibration = self.choice([3.0, 2.9, 3.1, round(self.uniform(0, 5.5), 3)])
        return {
            "temperature": self.sometimes(
                [None, NAN, math.inf, 999.9], self.randint(69, 121)
            ),
            "vibration": self.sometimes(
                [None, NAN, math.inf, -math.inf, 0.0, -0.0], vibration
            ),
            "rpm": self.sometimes([None, 65535, 2**31 - 1], 500 * self.randint(1, 12)),
        }

    def reading(self, time: datetime) -> dict:
        edge_cases = [
            None,
            {},
            {"lat": 1.0},
            {"lat": None, "lon": 2.0},
            {"lat": 0.0, "lon": 0.0},
        ]
        edge_cases += [
            {"lat": 91.0, "lon": 0.0},
            {"lat": -90.0, "lon": 180.0, "Alt": NAN},
        ]
        default_location = {"lon": -73.99 - self.randint(0, 2) / 100, "lat": 40.07}
        return {
            "vehicle_id": self.choice(_VEHICLE_IDS),
            "timestamp": self.clock(time),
            **self.measures(),
            "location": self.sometimes(edge_cases, default_location, 0.2),
        }

    def shipment(self, time: datetime) -> dict:
        towns = ["Ayr", "Ayr", "AYR ", 'Bad "Ems", Süd', None]
        return {
            "shipment_id": self.sometimes(
                [None, "", "S-1"], f"S-{self.randint(1, 40)}", 0.4
            ),
            "timestamp": self.clock(time),
            "origin": self.choice(towns),
            "destination": self.choice(towns),
            "carrier": self.choice(["Swift", "Swift", "ébène", None]),
            "estimated_delivery_days": self.sometimes([None], self.randint(1, 3)),
            "actual_delay_minutes": self.sometimes(
                [None, -5, 2**31 - 1], self.randint(0, 4), 0.3
            ),
            "risk_factor": self.choice(["weather", "none", "None ", None]),
            "temperature_anomaly": self.choice([True, False, False, None]),
        }

    def json_text(self, fields: dict) -> str | None:
        corrupted = {**fields, self.choice(list(fields)): self.choice(_BAD_VALUES)}
        renamed = {name.replace("rpm", "RPM"): value for name, value in fields.items()}
        nested = {"extra": {"rpm": 1, "vehicle_id": "inner"}, **fields}
        content = self.sometimes([corrupted, corrupted, renamed, nested], fields, 0.2)
        return self.sometimes(_BAD_JSON, json.dumps(content, separators=(",", ":")))

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 10)

    def messages(self, arrivals: list[tuple[datetime, dict]]) -> list[dict]:
        encoded = [
            (time, encode_payload(self.json_text(fields))) for time, fields in arrivals
        ]
        encoded += [
            (time + timedelta(minutes=15), payload) for time, payload in encoded[::10]
        ]
        encoded += [(MIDNIGHT, b"\xff\xfevehicle_id")]
        return [
            {
                "partition_no": n % 3,
                "msg_offset": 7 * n,
                "broker_time": time,
                "payload": payload,
            }
            for n, (time, payload) in enumerate(encoded)
        ]

    def archive(self) -> list[dict]:
        days = [
            MIDNIGHT - timedelta(days=n) for n in (0, 1, 2, 3, 5, 8, 12, 19, 26, 28)
        ]
        rows = [self.reading(self.near(self.choice(days))) for _ in range(1500)]
        stuck = {"vehicle_id": "stuck", "vibration": 3.0}
        rows += [
            {**self.reading(MIDNIGHT + timedelta(seconds=n)), **stuck}
            for n in range(-20, 20)
        ]
        return self.with_repeats(rows)

    def sensor_topic(self) -> list[dict]:
        arrivals = []
        for _ in range(700):
            arrival = self.near(MIDNIGHT + timedelta(minutes=self.choice([-15, 0, 15])))
            lag = timedelta(seconds=self.choice([0, 0, 0, -2, 5, 10, 15, 900, 86_400]))
            fields = self.reading(arrival - lag)
            arrivals.append(
                (arrival, self.sometimes([{**fields, "vehicle_id": ""}], fields))
            )
        return self.messages(arrivals)

    def features(self) -> list[dict]:
        values = self.with_repeats([self.measures() for _ in range(400)])
        labels = [0, 0, 0, 0, 1, -1, None]
        return [
            {"id": 3 * n - 10, **measures, "is_anomaly": self.choice(labels)}
            for n, measures in enumerate(values)
        ]

    def csv_lines(self) -> list[dict]:
        lines = [
            line + ending for line in _CSV_LINES for ending in ("", "", "\r", "\r\r")
        ]
        return [
            {"file_id": n % 7, "line_no": n + 1, "line": line}
            for n, line in enumerate(lines)
        ]

    def requests(self) -> list[dict]:
        def make_body() -> str | None:
            fields = self.measures()
            variants = [
                {**fields, "rpm": rpm}
                for rpm in (2140.0, "2140", "2.14e3", " 2140", "+1")
            ]
            return self.json_text(self.sometimes(variants, fields))

        days = [MIDNIGHT - timedelta(days=n) for n in (5, 10, 12, 20, 25)]
        return [
            {
                "request_id": n,
                "received_at": self.near(self.choice(days)),
                "body": make_body(),
            }
            for n in range(400)
        ]

    def shipment_history(self) -> list[dict]:
        times = [
            MIDNIGHT - timedelta(days=self.choice([3, 10, 11, 20])) for _ in range(300)
        ]
        return self.with_repeats([self.shipment(time) for time in times])

    def shipment_topic(self) -> list[dict]:
        arrivals = [self.near(MIDNIGHT - timedelta(days=1)) for _ in range(200)]
        late_ts = MIDNIGHT - timedelta(days=3)
        return self.messages(
            [(ts, self.shipment(self.choice([ts, late_ts]))) for ts in arrivals]
        )
