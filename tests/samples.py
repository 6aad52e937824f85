"""Small test datasets. All records are synthetic, and many are intentionally invalid."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bonebed.fossils.columns import (
    RETAINED_COLUMNS,
    RETAINED_TYPES,
    RANKS,
    with_csv_names,
)
from bonebed.fossils.inputs import INPUT_TYPES

HEADER = list(with_csv_names(RETAINED_TYPES))
EDGE_CASE_STRINGS = [
    "a,b",
    ' say "hi" ',
    "two\nlines",
    "dos\r\nline",
    "back\\",
    '\\"',
    "NA",
    " ",
    "#1",
    "é",
    "é",
    "𠁌",
]

# Disable broadcast joins and partition coalescing so that small tables exercise the large-table code paths.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def find(occurrence_no: int | None, **changes) -> dict:
    """Build a valid occurrence record, then apply the field overrides in ``changes``."""
    defaults = {
        "occurrence_no": occurrence_no,
        "collection_no": 10,
        "accepted_name": "Alpha minor",
        "accepted_rank": "species",
        "early_interval": "Late",
        "max_ma": 72.0,
        "min_ma": 66.0,
        "lat": 47.5,
        "lng": -106.5,
        "cc": "US",
        "formation": "Creek",
        "phylum": "Chordata",
        "class": "Reptilia",
        "genus": "Alpha",
    }
    return defaults | changes


def make_revision(
    revision_no: int, occurrence_no: int, hour: float, delay: float = 0, **changes
) -> dict:
    """Build an upsert record modified ``hour`` hours into 2024 and received ``delay`` hours later."""
    modified_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    timestamps = {
        "modified_at": modified_at,
        "received_at": modified_at + timedelta(hours=delay),
    }
    return (
        find(
            occurrence_no,
            revision_no=revision_no,
            change_type="upsert",
            dataset="dinos",
            **timestamps,
        )
        | changes
    )


def make_deletion(
    revision_no: int, occurrence_no: int, hour: float, delay: float = 0
) -> dict:
    return make_revision(
        revision_no,
        occurrence_no,
        hour,
        delay,
        change_type="delete",
        **dict.fromkeys(RETAINED_COLUMNS[1:]),
    )


def csv_line(fields, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def csv_lines(
    occurrences: list[dict],
    header: list[str] = HEADER,
    quoting: int = csv.QUOTE_MINIMAL,
) -> list[str]:
    rows = [
        [row.get("taxon_order" if name == "order" else name) for name in header]
        for row in occurrences
    ]
    return [csv_line(fields, quoting) for fields in (header, *rows)]


def make_export_records(file_no: int, dataset: str, lines: list[str]) -> list[dict]:
    return [
        dict(file_no=file_no, record_no=i, dataset=dataset, csv_text=line)
        for i, line in enumerate(lines)
    ]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in INPUT_TYPES[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_data_folder(
    folder: Path, on_top_of: str | None = None, **tables: list[dict]
) -> str:
    for name in INPUT_TYPES:
        table = arrow_table(name, tables.get(name, []))
        if on_top_of:
            table = pa.concat_tables(
                [pq.read_table(f"{on_top_of}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def edge_case_tables() -> dict[str, list[dict]]:
    """Build tables covering the jobs' edge cases: nulls, duplicates, limits, ties, poles, cycles and malformed CSV."""
    shared_occurrences = [find(900), find(901, accepted_name=None)]
    return {
        "dinos": [
            *_edge_case_occurrences(count(1)),
            *_colliding_occurrences(seed=1),
            find(-(2**63)),
            *shared_occurrences,
        ],
        "plants": [
            *_edge_case_occurrences(count(1001)),
            *_colliding_occurrences(seed=2),
            find(2**63 - 1),
            find(900),
            find(901),
        ],
        "export_records": _edge_case_exports(),
        "revisions": _edge_case_revisions(),
        "label_aliases": [
            dict(
                alias_no=-3,
                label_column="genus",
                spelling="Alpha beta",
                preferred="Beta",
            ),
            dict(
                alias_no=-2,
                label_column="genus",
                spelling="Alpha beta",
                preferred="Gamma",
            ),
            dict(alias_no=-1, label_column="genus", spelling="Beta", preferred="Delta"),
        ],
        "slicers": [
            dict(slicer_no=-1, periods=[None], datasets=None, countries=[]),
            dict(
                slicer_no=-2,
                periods=["Permian", "Permian", None],
                datasets=[],
                countries=None,
            ),
        ],
        "stored_collection": [dict(collection_no=10)],
        "stored_taxon": [dict(taxon_key=-1)],
        "stored_location": [dict(location_key=-1)]
        + [
            dict(location_key=key, cc="US", state="Unknown", has_valid_coords=False)
            for key in (-2, -3)
        ],
        "stored_time": [dict(time_key=-1), dict(time_key=-2, period_group="Permian")],
        "stored_fact": [
            dict(occurrence_no=1),
            dict(
                occurrence_no=800,
                collection_no=10,
                taxon_key=10**6,
                location_key=10**6,
                time_key=10**6,
            ),
            *[
                dict(
                    occurrence_no=i,
                    collection_no=10,
                    taxon_key=-1,
                    location_key=-1,
                    time_key=-1,
                )
                for i in (2, 3, 4)
            ],
            dict(
                occurrence_no=2,
                collection_no=10,
                taxon_key=-1,
                location_key=-1,
                time_key=-1,
            ),
            dict(
                occurrence_no=5,
                collection_no=10,
                taxon_key=-1,
                location_key=-2,
                time_key=-2,
                dataset_type="plantae",
            ),
        ],
    }


def _edge_case_occurrences(ids) -> list[dict]:
    ages = [
        (66.0, 66.0),
        (65.9, 60.0),
        (252.0, 250.0),
        (252.1, 251.0),
        (145.0, 145.0),
        (201.3, 5.0),
        (72.0, 70.0),
    ]
    ages += [(70.0, 90.0), (128.015, 72.005), (99999.995, 0.0), (99999.994, 0.0)]
    coords = [
        (90.0, 0.0),
        (90.0, 180.0),
        (89.995, -45.0),
        (-90.0, -180.0),
        (0.0, 179.999),
        (0.0, -179.999),
    ]
    coords += [
        (-0.0001, -5.0),
        (95.0, 0.0),
        (0.0, 999.9999995),
        (12.3456785, 999.9999994),
        (None, None),
    ]
    labels = [
        "Unknown",
        "NO__SPECIFIED",
        "NO_SPECIFIED",
        " no_class_specified",
        "Aves",
        " aves",
        "ALPHA BETA",
        "beta",
    ]
    rename_pairs = ["ab", "bc", "bd", "cd", "xy", "yz", "zx", "wx", "ss"]
    overrides = [
        *[{name: None} for name in RETAINED_COLUMNS[1:]],
        *[dict(max_ma=max_ma, min_ma=min_ma) for max_ma, min_ma in ages],
        *[
            dict(lat=lat, lng=lng, collection_no=20 + i)
            for i, (lat, lng) in enumerate(coords)
        ],
        *[dict(lat=lat, lng=lng and -lng, cc=None) for lat, lng in coords],
        *[
            dict.fromkeys(["cc", "state", "formation", "genus"], text)
            for text in EDGE_CASE_STRINGS
        ],
        *[
            dict.fromkeys(
                ["cc", "phylum", "class", "taxon_order", "family", "genus"], label
            )
            for label in labels
        ],
        *[
            dict(identified_name=old, accepted_name=new, difference="replaced")
            for old, new in rename_pairs
        ],
        *[dict(cc="𠁌" * length) for length in (10, 11)],
    ]
    duplicate = find(next(ids))
    conflicting_id = next(ids)
    conflicts = [
        find(conflicting_id, reid_no=reid_no, state=state)
        for reid_no in (None, 1, 2)
        for state in (None, "A", "B")
    ]
    return [
        *[find(next(ids), **override) for override in overrides],
        duplicate,
        duplicate,
        duplicate,
        *conflicts,
    ]


def _colliding_occurrences(seed: int) -> list[dict]:
    """Generate random records with low-cardinality columns, so ties, conflicts and duplicate IDs are frequent."""
    rng = random.Random(seed)
    values_by_column = {
        "collection_no": range(-3, 15),
        "lat": [0.0, -0.0, 0.01, 0.02, 0.08, 0.85, 89.99],
        "lng": [0.0, 0.015, -0.05, 180.0, -180.0, 179.99],
        "cc": ["US", "us", "NA", "Unknown", "A/B", "A"],
        "state": ["B/C", "C"],
        **dict.fromkeys(
            ["max_ma", "min_ma"], [66.0, 71.0, 76.0, 145.0, 201.3, 251.0, 10.0]
        ),
        **dict.fromkeys(
            ["accepted_name", "formation", *RANKS],
            ["A", "a", "B", "É", "𠁌", "～", "Unknown"],
        ),
    }
    return [
        find(
            rng.randrange(2000, 2600),
            **{
                name: rng.choice([*values, None])
                for name, values in values_by_column.items()
            },
        )
        for _ in range(250)
    ]


def _edge_case_exports() -> list[dict]:
    raw_numbers = [
        "1e2",
        "+7",
        " 7",
        "7\n",
        "7.",
        ".5",
        "1d",
        "1e999",
        "Infinity",
        "0x10",
        "٣",
        str(2**63),
        "n/a",
    ]
    occurrences = [
        find(i, state=text)
        for i, text in enumerate([*EDGE_CASE_STRINGS, 'long, "quoted" ' * 2000])
    ]
    occurrences += [
        find(100 + i, **{name: text})
        for i, text in enumerate(raw_numbers)
        for name in ("lat", "collection_no")
    ]
    occurrences += [find(None), find(200, cc="NA"), find(201), find(201)]
    lines = csv_lines(occurrences)
    return [
        *make_export_records(-1, "dinos", [*lines, lines[1] + ",", "1,2", '""']),
        *make_export_records(
            -2,
            "plants",
            csv_lines([find(300)], ["a, b", *reversed(HEADER)], csv.QUOTE_ALL),
        ),
        *make_export_records(
            -3, "plants", csv_lines([find(301)], ["occurrence_no", "state", " genus"])
        ),
        *make_export_records(-4, "dinos", csv_lines([])),
    ]


def _edge_case_revisions() -> list[dict]:
    return [
        make_revision(-1, 1, hour=0),
        make_revision(-1, 1, hour=0),
        make_deletion(-2, 2, hour=24, delay=24),
        make_revision(-3, 2, hour=23.9999, delay=2500),
        make_revision(-4, 3, hour=5, delay=24.0001, accepted_name=None),
        make_revision(-5, 4, hour=5, max_ma=None),
        make_revision(-6, 5, hour=9, genus="Later"),
        make_revision(-7, 5, hour=9, delay=2000, genus="Earlier", dataset="plants"),
        make_deletion(-8, 6, hour=1),
        make_revision(-9, 6, hour=2, lat=None, lng=None),
        make_deletion(-10, 7, hour=1),
    ]
