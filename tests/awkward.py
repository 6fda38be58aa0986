"""A small set of tables made of edge cases. Everything here, the broken payloads too, is made up for the tests."""

import json
from datetime import timedelta
from random import Random

from tests.support import at

LINES = ["trunk"] * 6 + [
    "red",
    " RED ",
    "red\t",
    "blue",
    "Émile",
    "émile",
    "green",
    "ｚ",
    "\U0001f689",
    "",
    None,
]
LINE_NAMES = [
    "red",
    "RED",
    "o'wen-quay 2ND",
    "étoile_west ",
    "a  & b",
    "ｚ",
    "\U0001f689",
    "",
]
STATIONS = ["HUB"] * 5 + [
    "hub ",
    "A",
    "a",
    "B",
    "C",
    "D",
    "E",
    "É",
    "F\t",
    " ",
    "",
    None,
]
STATION_NAMES = [
    "Alder",
    "Alder",
    "alder",
    "The lift is out.",
    "Unknown Station",
    "\U0001f689 Halt",
    "",
    None,
]
TEXTS = ["The lift is out.", " The lift is out. ", 'Line one\n"two"', "", None]
CATEGORIES = ["Works", "works", "None", "Unknown", "General", "", None]
SEVERITIES = [0, 1, 4, 4, 6, 6, 7, 7, 9, 16, 20]
WAITS = [-5, 0, 1, 3, 9, 59, 60, 61, 120, 600, 3600, 3601, 2**31 - 1, None]
ARRIVAL_TIMES = [
    "2025-03-30T00:59:59Z",
    "2025-03-30T02:00:00.25+01:00",
    "2025-03-30T01:30:00",
    "2025-03-30",
    "2025-02-30T10:00:00Z",
    "10:00:00",
    "due",
    "",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    "<html>Back soon</html>",
    '[{"id": "red"',
    "[null]",
    "[{}, 1]",
    "[] []",
]

# Just before midnight, on both sides of the retention cutoff and the daylight saving time transition.
EVENINGS = [
    "2024-12-31T23:00",
    "2025-03-23T23:00",
    "2025-03-28T23:00",
    "2025-03-29T23:00",
    "2025-03-31T23:00",
]

ABSENT = object()


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    return {
        "line_status": [rng.reading(3 * i) for i in range(900)],
        "line_arrivals": _with_duplicates([rng.prediction(3 * i) for i in range(1500)]),
        "station_disruptions": [rng.notice(3 * i) for i in range(250)],
        "station_names": [
            {"station_id": code, "station_name": name}
            for code, name in {
                "HUB": "Hub",
                "A": "Alder",
                "a": "Acorn",
                "B ": "Birch",
                "É": "Elm",
                "Z": "Elm",
            }.items()
        ],
        "status_lookups": [
            {
                "lookup_id": i,
                "line_id": rng.choice([*LINES, "unknown"]),
                "asked_at": rng.stamp(),
            }
            for i in range(300)
        ],
        "status_responses": rng.responses(rng.status_document, most_documents=4),
        "arrival_responses": rng.responses(rng.arrival_document, most_documents=25),
        "disruption_responses": rng.responses(
            rng.disruption_document, most_documents=2
        ),
        "bus_responses": rng.responses(rng.arrival_document, most_documents=25),
    }


def _with_duplicates(rows):
    return rows + [{**row, "id": row["id"] + 1} for row in rows[::10]]


def _document(**values):
    return {key: value for key, value in values.items() if value is not ABSENT}


class _RandomDataGenerator(Random):
    def rarely(self, rare_values, default, probability=0.02):
        return self.choice(rare_values) if self.random() < probability else default

    def stamp(self, marks=48, undated=0.02):
        """Return a nullable timestamp within a microsecond of a five-minute boundary, where all thresholds fall."""
        offset = timedelta(
            minutes=5 * self.randrange(marks), microseconds=self.rarely([-1, 1], 0, 0.2)
        )
        return self.rarely([None], at(self.choice(EVENINGS)) + offset, undated)

    def reading(self, row_id):
        return {
            "id": row_id,
            "line_id": self.choice(LINES),
            "line_name": self.rarely(LINE_NAMES, "red", 0.3),
            "status_severity": self.rarely(
                [None, None, -40, 21, 2**31 - 1], self.choice(SEVERITIES), 0.012
            ),
            "status_severity_description": self.choice(CATEGORIES),
            "reason": self.choice(TEXTS),
            "disruption_category": self.choice(CATEGORIES),
            "ingested_at": self.stamp(),
        }

    def prediction(self, row_id):
        # Limit every line except the trunk to a few stations, so that not all lines share a station.
        line_index = self.randrange(len(LINES))
        return {
            "id": row_id,
            "vehicle_id": self.choice(["v1", "v1", "V1", "v2", "", None]),
            "line_id": LINES[line_index],
            "station_id": self.choice(STATIONS[line_index : line_index + 3]),
            "station_name": self.choice(STATION_NAMES),
            "platform_name": self.rarely(["Down", "", None], "Up", 0.2),
            "destination_id": self.rarely(["a", "", None], "A", 0.2),
            "destination_name": self.choice(STATION_NAMES),
            "time_to_station": self.choice(WAITS),
            "expected_arrival": self.stamp(),
            "ingested_at": self.stamp(marks=16),
        }

    def notice(self, row_id):
        return {
            "id": row_id,
            "station_id": self.choice(STATIONS),
            "station_name": self.choice(STATION_NAMES),
            "disruption_type": self.rarely(CATEGORIES, "Works", 0.3),
            "category": self.choice(CATEGORIES),
            "description": self.choice(TEXTS),
            "ingested_at": self.stamp(),
        }

    def responses(self, make_document, most_documents):
        """Generate up to three separately timestamped responses per poll, including some duplicates."""
        rows = []
        for poll_id in range(60):
            for part in range(self.choice([1, 1, 2, 3])):
                documents = [
                    make_document() for _ in range(self.randint(0, most_documents))
                ]
                payload = documents[0] if len(documents) == 1 else documents
                rows.append(
                    {
                        "response_id": 2**62 + 3 * poll_id + part,
                        "poll_id": poll_id,
                        "polled_at": self.stamp(undated=0),
                        "http_status": self.rarely([404, 404, 500, None], 200, 0.1),
                        "body": self.rarely(
                            MALFORMED_BODIES,
                            json.dumps(payload, indent=self.choice([None, 1])),
                            0.08,
                        ),
                    }
                )
        return rows + rows[::7]

    def required(self, values):
        """Pick a value for a field that may be absent but causes its poll to be rejected if null."""
        return self.rarely(
            [None],
            self.choice([ABSENT, *(value for value in values if value is not None)]),
            0.005,
        )

    def optional(self, values):
        return self.choice([ABSENT, None, *values])

    def status_document(self):
        statuses = [
            _document(
                statusSeverity=self.rarely(
                    ["7", "n/a", 7.5, -1, 21, 21], self.required(SEVERITIES), 0.05
                ),
                reason=self.optional(TEXTS),
                disruption=self.optional(
                    [{}, {"category": "Works", "description": "Rails"}]
                ),
            )
            for _ in range(self.randint(0, 3))
        ]
        line_statuses = self.rarely([ABSENT, ABSENT, None], statuses, 0.1)
        return _document(
            id=self.required(LINES),
            name=self.required(LINE_NAMES),
            lineStatuses=line_statuses,
            ID="other",
        )

    def arrival_document(self):
        return _document(
            vehicleId=self.optional(["v1", ""]),
            lineId=self.required(LINES),
            naptanId=self.required(STATIONS),
            stationName=self.required(STATION_NAMES),
            destinationName=self.optional(STATION_NAMES),
            timeToStation=self.rarely(["soon", "60", 1.5], self.required(WAITS), 0.002),
            expectedArrival=self.optional(ARRIVAL_TIMES),
            timing=self.optional([{"read": [1, 2]}, []]),
        )

    def disruption_document(self):
        stops = [
            _document(
                atcoCode=self.required(STATIONS),
                commonName=self.choice([ABSENT, *STATION_NAMES]),
            )
            for _ in range(self.randint(0, 3))
        ]
        return _document(
            type=self.optional(CATEGORIES),
            description=self.optional(TEXTS),
            stationAtcoCode=self.choice([ABSENT, *STATIONS]),
            affectedStops=self.optional([stops] * 4),
        )
