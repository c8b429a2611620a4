"""Small synthetic test tables with the same schemas as the project's tables.

They cover common edge cases: nulls, NaN, infinities, negative zeros, delimiters, confusable
strings, duplicates, and skew where one value or row makes up a third of a table.
"""

import random
from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
EDGE_CASE_STRINGS = [
    "",
    "?",
    "null",
    "a,b",
    'say "x"',
    "a|b",
    " North",
    "café",
    "café",
]
# These two sort in opposite orders by UTF-16 code unit and by code point.
EDGE_CASE_STRINGS += ["～", "\U0001f40c"]
OUTCOMES = ["sound", "worn", "misaligned", "cracked"]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MEASUREMENT_TYPES = {
    "site": pa.string(),
    "temperature": pa.float64(),
    "material": pa.string(),
    "vibration": pa.float32(),
    "load_step": pa.int32(),
    "crew_shift": pa.string(),
    "cycle_count": pa.int64(),
}


def write_edge_case_tables(folder: Path) -> None:
    """Write every table as ``<name>.parquet``."""
    builders = {
        "inspections": _generate_inspections,
        "inspection_feed": _generate_feed,
        "specimens": _generate_specimens,
        "spectra": _generate_spectra,
        "survey_forms": _generate_questionnaires,
        "eval_runs": _generate_runs,
        "eval_predictions": _generate_predictions,
        "ensemble_scores": _generate_scores,
        "forest_nodes": _forest,
    }
    for name, build in builders.items():
        schema, rows = build(random.Random(name))
        table = pa.table(list(zip(*rows)), schema=pa.schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")


def _maybe_corrupt(rng, value, *bad_values):
    return rng.choice(bad_values or [None]) if rng.random() < 0.03 else value


def _generate_measurements(rng, sites):
    """Generate seven features and an outcome derived from two of them, with 10% label noise."""
    temperature = rng.uniform(20, 90)
    load_step = rng.randint(-3, 6)
    outcome = OUTCOMES[(temperature > 62) + 2 * (load_step > 3)]
    return (
        _maybe_corrupt(rng, rng.choice(sites)),
        _maybe_corrupt(rng, temperature, None, nan, inf, -inf, -999.0),
        _maybe_corrupt(rng, rng.choice(["steel", "Steel", "alloy"])),
        _maybe_corrupt(
            rng,
            rng.choice([0.0, -0.0, rng.expovariate(1), rng.expovariate(1)]),
            None,
            nan,
        ),
        _maybe_corrupt(rng, load_step),
        rng.choice(["day", "night"]),
        _maybe_corrupt(rng, 2**40 + rng.randrange(10**6)),
        _maybe_corrupt(rng, outcome if rng.random() < 0.9 else rng.choice(OUTCOMES)),
    )


def _generate_inspections(rng):
    schema = {"inspection_id": pa.int64(), "bay_no": pa.int16(), **_MEASUREMENT_TYPES}
    sites = ["north"] * 6 + EDGE_CASE_STRINGS
    rows = [
        (7 * i - 70, _maybe_corrupt(rng, 1), *_generate_measurements(rng, sites))
        for i in range(400)
    ]
    return {**schema, "outcome": pa.string()}, rows


def _generate_feed(rng):
    schema = {
        "inspection_id": pa.int64(),
        "inspected_at": _TIMESTAMP_TYPE,
        "sent_at": _TIMESTAMP_TYPE,
    }
    rows = []
    for row_id in range(120):
        inspected_at = START + timedelta(hours=row_id)
        sent_at = inspected_at + timedelta(days=rng.choice([0, 0, 0, 4]))
        *features, outcome = _generate_measurements(
            rng, ["north", "south", *EDGE_CASE_STRINGS]
        )
        rows.append(
            (
                row_id,
                _maybe_corrupt(rng, inspected_at),
                sent_at,
                *features,
                _maybe_corrupt(rng, outcome, "bent"),
            )
        )
    rows.append((-1, START, START, *[None] * 8))
    return {**schema, **_MEASUREMENT_TYPES, "outcome": pa.string()}, rows + rows[
        :9
    ] + rows[:1] * 60


def _generate_specimens(rng):
    string_cols = [
        "locality",
        "habitat",
        "shell_shape",
        "colour",
        "texture",
        "season",
        "species",
    ]
    schema = {"specimen_id": pa.int64(), "collected_on": pa.date32()}
    rows = []
    for row_id in range(300):
        species_idx = rng.randrange(3)
        traits = [f"t{(species_idx + rng.choice([0, 0, 1, 2])) % 4}" for _ in range(3)]
        values = [
            rng.choice([*EDGE_CASE_STRINGS, f"bay {row_id}"]),
            *traits,
            traits[0],
            "all year",
        ]
        values = [
            _maybe_corrupt(rng, value)
            for value in (*values, ["helix", "Helix", "limax"][species_idx])
        ]
        skewed_values = ["pond", "t0", "t0", "t0", "t0", "all year", "helix"]
        collected_on = _maybe_corrupt(rng, date(2025, 1, 1) + timedelta(days=row_id))
        rows.append((row_id, collected_on, *(values if row_id % 3 else skewed_values)))
    return {**schema, **dict.fromkeys(string_cols, pa.string())}, rows


def _generate_spectra(rng):
    band_types = {f"band_{i:02d}": pa.float32() for i in range(24)}
    rows = []
    for row_id in range(300):
        mineral = [1, 2, 10, 3, 4][row_id % 5] if row_id else 7
        values = [
            rng.gauss(3.0 * ((mineral + i) % 5 == 0) + mineral % 3, 0.6)
            for i in range(24)
        ]
        values[7], values[20] = 1.5, values[4]
        values[11], values[18] = float(rng.randint(-7, 7)) or -0.0, float(
            rng.randrange(16)
        )
        values[0] = _maybe_corrupt(rng, values[0], None, nan, inf)
        rows.append(
            (row_id, *values, _maybe_corrupt(rng, mineral) if row_id else mineral)
        )
    return {"spectrum_id": pa.int64(), **band_types, "mineral": pa.int32()}, rows


def _generate_questionnaires(rng):
    schema = {
        "age_band": pa.int32(),
        "district_code": pa.int64(),
        "channel": pa.string(),
        "complaints": pa.int32(),
        "rooms": pa.int16(),
        "renewed": pa.bool_(),
        "wait_minutes": pa.float64(),
        "rating": pa.int32(),
    }
    rows = []
    for _ in range(400):
        channel = rng.choice(["web", "WEB", "phone\t"])
        base_rating = {"web": 1, "WEB": 2}.get(channel, 10)
        rating = base_rating if rng.random() < 0.8 else rng.choice([1, 10])
        values = (
            rng.randint(1, 3),
            rng.choice([2, 10]),
            channel,
            0,
            2,
            rng.random() < 0.5,
        )
        wait = _maybe_corrupt(rng, rng.randrange(4) / 2, None, nan)
        rows.append(
            (
                *[_maybe_corrupt(rng, value) for value in values],
                wait,
                _maybe_corrupt(rng, rating),
            )
        )
    return schema, rows + [(1, 2, "web", 0, 2, True, 0.5, 1)] * 200 + [(None,) * 8] * 2


def _generate_runs(rng):
    schema = {
        "run_id": pa.int64(),
        "algorithm": pa.string(),
        "file_name": pa.string(),
        "parallelism": pa.int32(),
        "submitted_at": _TIMESTAMP_TYPE,
    }
    files = [
        "a.parquet",
        "a.v2.parquet",
        ' Crème, "raw" .parquet',
        ".hidden",
        "two\nlines",
    ]
    rows = [
        (
            i,
            rng.choice(["aode", "kdb-k.2"]),
            files[i % 5],
            1,
            START + timedelta(days=i // 7),
        )
        for i in range(20)
    ]
    return schema, rows


def _generate_predictions(rng):
    schema = {"run_id": pa.int64(), "instance_id": pa.int64()}
    schema |= dict.fromkeys(["model", "repeat_no", "fold_no"], pa.int32())
    schema |= {
        "label": pa.float64(),
        "prediction": pa.int32(),
        "scored_at": _TIMESTAMP_TYPE,
    }
    rows = []
    # Run 0 has no predictions, and run 20 has no matching row in eval_runs.
    for run in range(1, 21):
        for model in [[-1], [-1, 0, 1], [0, 1], [-1, 3]][run % 4]:
            for instance in range(6):
                for repeat in rng.sample(range(11), rng.choice([1, 4, 10])):
                    label = float(_maybe_corrupt(rng, instance % 3, 0, 1))
                    prediction = rng.choice(
                        [instance % 3, instance % 2, rng.randrange(3)]
                    )
                    scored_at = START + timedelta(hours=rng.randrange(72))
                    rows.append(
                        (
                            run,
                            instance,
                            model,
                            repeat,
                            _maybe_corrupt(rng, 1),
                            label,
                            prediction,
                            scored_at,
                        )
                    )
    return schema, rows + rows[::7] + rows[:1] * (len(rows) // 2)


def _generate_scores(rng):
    member_type = pa.struct({"scores": pa.list_(pa.float64()), "model": pa.int32()})
    schema = {"score_id": pa.int64(), "ensemble": pa.string(), "n_classes": pa.int32()}
    invalid_scores = [
        None,
        [],
        [0.5],
        [0.0, -0.0, 0.0],
        [nan, 1.0, 0.0],
        [inf, 1.0, 0.0],
    ]
    invalid_scores += [[None, 1.0, 0.0], [-0.1, 1.0, 0.0]]
    rows = []
    for row_id in range(150):
        members = [
            {
                "scores": [rng.choice([0.1, 0.2, 0.3, 0.7]) for _ in range(3)],
                "model": model,
            }
            for model in rng.sample(range(6), rng.randrange(5))
        ]
        members += [{"scores": rng.choice(invalid_scores), "model": 9}, None][
            : rng.randrange(3)
        ]
        members += [{"scores": [0.0, 0.0, 9.0], "model": None}] * (row_id % 10 == 0)
        label = rng.choice([0, 1, 2, 0, 1, 2, None, 3, -1])
        rows.append(
            (row_id, rng.choice(["a", "A"]), 3, label, _maybe_corrupt(rng, members))
        )
    return {**schema, "label": pa.int32(), "members": pa.list_(member_type)}, rows


def _forest(rng):
    schema = {"node_id": pa.int64(), "tree_no": pa.int32(), "node_depth": pa.int32()}
    schema |= {"feature": pa.string(), "threshold": pa.float64()}
    schema |= {
        "left_values": pa.list_(pa.string()),
        "left_id": pa.int64(),
        "right_id": pa.int64(),
    }
    valid_splits = [
        ("temperature", 62.0, None),
        ("load_step", 3.0, None),
        ("vibration", 0.0, None),
        ("site", None, ["north", "", None]),
        ("material", 1.0, ["steel"]),
        ("crew_shift", None, []),
    ]
    invalid_splits = [
        ("site", 1.0, None),
        ("temperature", None, None),
        (None, 1.0, None),
    ]
    rows = []
    for tree_no, max_depth in [(0, 3), (2, 0), (5, 2), (6, 3), (9, 1)]:
        for node_no in range(1, 2 ** (max_depth + 1)):
            depth, id_offset = node_no.bit_length() - 1, 100 * tree_no
            child_ids = [
                _maybe_corrupt(rng, id_offset + 2 * node_no + side) for side in (0, 1)
            ]
            split = (
                *rng.choice(valid_splits + invalid_splits * (depth > 1)),
                *child_ids,
            )
            class_counts = [float(rng.choice([1, 1, 2, 30])) for _ in OUTCOMES]
            split = split if depth < max_depth else [None] * 5
            rows.append((id_offset + node_no, tree_no, depth, *split, class_counts))
    return {**schema, "class_counts": pa.list_(pa.float64())}, rows
