"""Test that every service pair passing the significance checks is a propagation path, using synthetic onsets."""

from collections import defaultdict
from datetime import timedelta
from itertools import permutations
from math import prod
from random import Random

import pytest

from logwright.models.propagation import (
    MAX_EXPECTED_FALSE_PATHS,
    MAX_LAG,
    MIN_LIFT,
    MIN_OCCURRENCES,
    learn_paths,
)
from tests.support import CLUSTER_LIKE_SETTINGS, settings, values

DAY, LAG = 86_400, MAX_LAG.total_seconds()
OBSERVATION_PERIOD = timedelta(days=400)
OUTAGES = [day * (DAY + 420) for day in range(6)]


def reference_paths(onsets):
    histories = defaultdict(list)
    for service, ts in sorted(onsets):
        histories[service].append(ts)
    histories = {
        service: timestamps
        for service, timestamps in histories.items()
        if len(timestamps) >= MIN_OCCURRENCES
    }
    timestamps = sum(histories.values(), [])
    fleet_size = len(histories) + 10
    preceding_counts = {
        ts: sum(0 <= ts - other <= LAG for other in timestamps) for ts in timestamps
    }
    window_counts = {
        ts: sum(abs(ts - other) <= LAG for other in timestamps) for ts in timestamps
    }
    for (leader, causes), (follower, effects) in permutations(histories.items(), 2):
        matches = {
            effect: cause
            for effect in effects
            for cause in causes
            if 0 < effect - cause <= LAG
        }
        occurrences = len(matches)
        lags = [effect - cause for effect, cause in matches.items()]
        if occurrences < max(
            MIN_OCCURRENCES,
            MIN_LIFT * len(effects) * len(causes) * (MAX_LAG / OBSERVATION_PERIOD),
        ):
            continue
        expected_cooccurring = fleet_size * prod(
            (window_counts[cause] - 2) / fleet_size for cause in matches.values()
        )
        p_stable_lag = ((max(lags) - min(lags) + 1) / max(lags)) ** (occurrences - 1)
        p_early_onset = (
            max(
                preceding_counts[cause] / window_counts[cause]
                for cause in matches.values()
            )
            ** occurrences
        )
        if (
            expected_cooccurring
            * (expected_cooccurring - 1)
            * min(p_stable_lag, p_early_onset)
            < MAX_EXPECTED_FALSE_PATHS
        ):
            yield leader, follower, list(matches.values()), list(
                matches
            ), occurrences / (len(effects) + 1)


def learnt_paths(spark, onsets, **options):
    paths = learn_paths(
        spark.createDataFrame(onsets, "service string, second long"),
        OBSERVATION_PERIOD,
        **options,
    )
    return values(
        paths, "leader", "follower", "spreads.from", "spreads.to", "confidence"
    )


def onsets_for_outages(delays):
    return [
        (service, start + delay)
        for start in OUTAGES
        for service, delay in delays.items()
    ]


def second_of_a_crowd():
    rng = Random(1)
    app_onsets = [
        (f"app-{index}", start + rng.randint(61, 900))
        for start in OUTAGES
        for index in range(300)
    ]
    return onsets_for_outages({"dns": 0, "db": 60}) + app_onsets


def amid_a_steady_cascade():
    return onsets_for_outages(
        {"db": 0, "api": 60} | {f"web-{index}": 120 + 10 * index for index in range(20)}
    )


def in_a_tied_second():
    return onsets_for_outages({"cache": 0, "db": 0, "api": 60})


def many_failures_apart():
    isolated_onsets = [
        (name, day * DAY + offset)
        for day in range(1, 40)
        for name, offset in (("db", 0), ("api", DAY // 2))
    ]
    delays = {"before-{}": 0, "db": 30, "between-{}": 60, "api": 90}
    incident_onsets = [
        (name.format(day), day * DAY + delay)
        for day in (0, 40)
        for name, delay in delays.items()
    ]
    unrelated_services = [name for name, _ in incident_onsets if "-" in name]
    return (
        isolated_onsets
        + incident_onsets
        + [(name, day * DAY) for day, name in enumerate(unrelated_services, 50)]
    )


@pytest.mark.parametrize(
    "plant, leader, followers",
    [
        (second_of_a_crowd, "db", 300),
        (amid_a_steady_cascade, "api", 20),
        (in_a_tied_second, "db", 1),
        (many_failures_apart, "db", 1),
    ],
)
def test_detects_leader_at_any_position_in_failure_sequence(
    spark, plant, leader, followers
):
    paths = learnt_paths(spark, plant())
    assert sum(path[0] == leader for path in paths) == followers
    assert paths == list(reference_paths(plant()))


@pytest.mark.parametrize("tile_size", [3, 256])
def test_tiled_path_search_matches_brute_force(spark, tile_size):
    rng = Random(2)
    onsets = {
        (
            f"service-{rng.randrange(40)}",
            rng.randrange(-2, 10) * DAY + 60 * rng.randint(-45, 45),
        )
        for _ in range(200)
    }
    onsets = [
        *onsets,
        *onsets_for_outages(
            {"first": 9000, "just in time": 10_800, "too late": 10_801}
        ),
    ]
    expected = list(reference_paths(onsets))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert learnt_paths(spark, onsets, tile_size=tile_size) == expected
    assert len(expected) > 20
