import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from domewatch.operators import neighbours, pointings
from domewatch.operators.target_names import resolve_target_names
from domewatch.plans import archive
from domewatch.sources.tables import read_table
from tests.builders import make_observation, to_sexagesimal, make_table
from tests.compare import assert_same_rows, find_connected_components

ARCSEC = 1 / 3600


def generate_clustered_positions():
    """Generate dense and sparse clusters at the RA wraparound, both poles and elsewhere, plus a long chain."""
    rng = random.Random(5)
    clusters = [
        (0, -30, 15),
        (0, 0, 150),
        (200, 45, 60),
        (200.06, 45, 25),
        (77, 5, 500),
    ]
    positions_deg = [
        (
            ra + rng.uniform(-spread, spread) * ARCSEC,
            dec + rng.uniform(-spread, spread) * ARCSEC,
        )
        for ra, dec, spread in clusters
        for _ in range(80)
    ]
    positions_deg += [
        (rng.uniform(0, 360), sign * (90 - rng.uniform(0, 0.05)))
        for sign in (1, -1) * 30
    ]
    positions_deg += [(120.0, -50 + 59.9 * n * ARCSEC) for n in range(40)]
    positions_deg += [(130.0, -50 + 60.1 * n * ARCSEC) for n in range(5)]
    return sorted(
        {tuple(to_sexagesimal(*position).values()) for position in positions_deg}
    )


def within_arcminute(positions):
    def parse_sexagesimal(text):
        units, minutes, seconds = map(float, text.split(":"))
        return math.copysign(abs(units) + minutes / 60 + seconds / 3600, units)

    ra, dec = np.radians(
        [(15 * parse_sexagesimal(ra), parse_sexagesimal(dec)) for ra, dec in positions]
    ).T
    vectors = np.column_stack(
        [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)]
    )
    sines = np.linalg.norm(np.cross(vectors[:, None], vectors), axis=2)
    return np.degrees(np.arctan2(sines, vectors @ vectors.T)) <= 60 * ARCSEC


@pytest.mark.parametrize("targets_per_cell", [6, 1000])
def test_repeat_pointings_match_brute_force(spark, monkeypatch, targets_per_cell):
    monkeypatch.setattr(neighbours, "SOURCES_PER_LIST", 3)
    rng = random.Random(6)
    positions = generate_clustered_positions()
    visits = sorted(
        {
            (f"P{rng.randrange(40)}", *position)
            for position in positions + positions[::3]
        }
    )
    adjacency = within_arcminute([visit[1:] for visit in visits])
    programs = np.array([visit[0] for visit in visits])
    frames = [
        make_observation(program_id=p, right_ascension=ra, declination=dec)
        for p, ra, dec in visits
    ]
    result_df = pointings.find_repeat_pointings(
        make_table(spark, "observations", frames), targets_per_cell=targets_per_cell
    )
    expected = [
        (*visit, len(set(programs[adjacency[n]])) - 1) for n, visit in enumerate(visits)
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("targets_per_cell", [6, 1000])
def test_sky_fields_match_brute_force(spark, targets_per_cell):
    positions = generate_clustered_positions()
    edges = np.argwhere(within_arcminute(positions))
    fields = find_connected_components((positions[a], positions[b]) for a, b in edges)
    frames = [
        make_observation(right_ascension=ra, declination=dec) for ra, dec in positions
    ]
    result_df = pointings.sky_fields(
        make_table(spark, "observations", frames), targets_per_cell=targets_per_cell
    )
    expected = [
        (*position, *field[0], len(field)) for field in fields for position in field
    ]
    assert_same_rows(result_df.collect(), expected)


def test_cone_search_across_pole(spark):
    positions = {
        "near": (10.0, 89.0),
        "across": (190.0, 89.5),
        "outside": (190.0, 88.0),
    }
    frames = [
        make_observation(object=name, **to_sexagesimal(*position))
        for name, position in positions.items()
    ]
    result_df = pointings.cone_search(
        make_table(spark, "observations", frames), 10.0, 89.0, 2.0
    )
    separations = result_df.select("object", "separation_deg").collect()
    assert_same_rows(separations, [("near", 0.0), ("across", 1.5)])


def test_target_resolution_combines_name_similarity_and_proximity(spark):
    # (raw name, right ascension, northward offset in arcseconds, frame count, resolved name)
    cases = [
        ("Abc 12", 10.0, 0, 9, "Abc 12"),
        ("abc_012", 10.0, 1000, 2, "Abc 12"),
        (" ABC12 field", 10.0, 2500, 1, "Abc 12"),
        ("Lantern", 10.0, 1, 3, "Abc 12"),
        ("abc-12", None, 0, 1, "Abc 12"),
        ("Abc 13", 10.0, 30, 2, "Abc 13"),
        ("Abd 12", 10.0, 60, 2, "Abd 12"),
        ("ABC 12", 200.0, 0, 4, "ABC 12"),
        ("Marigold A", 50.0, 0, 3, "Marigold A"),
        ("Marigold A field", 50.0, 600, 5, "Marigold A"),
        ("Marigild A", 50.0, 20, 1, "Marigold A"),
        ("Marigold B", 50.0, 10, 2, "Marigold B"),
        ("???", None, 0, 1, "???"),
    ]
    frames = [make_observation(object=None), make_observation(object=" ")]
    for name, ra, dec_offset, n_frames, _ in cases:
        coords = (
            {"declination": "--"}
            if ra is None
            else to_sexagesimal(ra, 5 + dec_offset * ARCSEC)
        )
        frames += [make_observation(object=name, **coords)] * n_frames
    for obs_type in ("BIAS", "DARK"):
        frames.append(
            make_observation(
                object=obs_type, obs_type=obs_type, **to_sexagesimal(10.0, 5.0)
            )
        )

    rows = resolve_target_names(make_table(spark, "observations", frames)).collect()
    resolved = {row.object: row for row in rows}
    expected = {name: target for name, *_, target in cases} | {
        "BIAS": "BIAS",
        "DARK": "DARK",
    }
    assert {name: row.target_name for name, row in resolved.items()} == expected
    assert resolved["abc-12"] == ("abc-12", "Abc 12", 10.0, 5.0, 1, 5, 16)
    assert resolved["BIAS"].ra_deg is None


def test_archive_target_resolution_covers_all_named_frames(spark, data_dir):
    resolved = archive.target_name_resolution(spark, data_dir).collect()
    named_frames_df = read_table(spark, data_dir, "observations").filter(
        F.trim("object") != ""
    )
    assert sum(row.n_frames for row in resolved) == named_frames_df.count()

    def normalize_name(name):
        return "".join(filter(str.isalnum, name.lower().replace("field", "")))

    assert all(
        normalize_name(row.object) == normalize_name(row.target_name)
        for row in resolved
    )
    n_targets = len({normalize_name(row.object) for row in resolved})
    assert len({row[1:4] for row in resolved}) == n_targets < len(resolved)
