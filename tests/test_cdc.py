"""Tests for CDC operators and as-of joins against row-by-row reference implementations."""

from datetime import UTC, datetime, timedelta
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tillhouse.operators.cdc import ChangeRules, apply_changes, change_history
from tillhouse.operators.timeline import as_of_join

START = datetime(2025, 1, 1, tzinfo=UTC)
EVENT_SCHEMA = "key string, at timestamp, turn int, kind string, a string, b int"

event_times = st.integers(0, 12).map(lambda step: START + timedelta(minutes=25 * step))
events = st.lists(
    st.tuples(
        st.sampled_from(["x", "y", None]),
        event_times,
        st.integers(0, 2),
        st.sampled_from(["set", "set", "set", "delete", None]),
        st.sampled_from([None, None, "", "p", "q"]),
        st.sampled_from([None, None, 1, 2]),
    ),
    min_size=25,
    max_size=50,
    unique_by=lambda event: event[:3],
)


def make_change_rules(ignore_nulls):
    return ChangeRules(
        ["key"], ["at", "turn"], ["a", "b"], ignore_nulls, "kind = 'delete'"
    )


def replay_history(feed, ignore_nulls):
    for key in {event[0] for event in feed}:
        values = None
        versions = []
        for ts, changes in groupby(
            sorted(event[1:] for event in feed if event[0] == key),
            lambda event: event[0],
        ):
            for _, _, op, *updates in changes:
                previous = values if ignore_nulls and values else (None, None)
                values = (
                    None
                    if op == "delete"
                    else [
                        old if new is None else new
                        for old, new in zip(previous, updates)
                    ]
                )
            versions.append((ts, values))
        for (valid_from, values), (valid_to, _) in zip(
            versions, [*versions[1:], (None, None)]
        ):
            if values:
                yield key, *values, valid_from, valid_to, "N" if valid_to else "Y"


def replay_current_state(feed, ignore_nulls):
    return [row[:3] for row in replay_history(feed, ignore_nulls) if row[-1] == "Y"]


@given(feed=events)
def test_current_state_and_history_match_event_replay(frame, feed):
    duplicated_df = frame(feed + feed[::2], EVENT_SCHEMA).repartition(3)
    for ignore_nulls in (True, False):
        assert_rows(
            apply_changes(duplicated_df, make_change_rules(ignore_nulls)),
            replay_current_state(feed, ignore_nulls),
        )
        assert_rows(
            change_history(duplicated_df, make_change_rules(ignore_nulls)),
            replay_history(feed, ignore_nulls),
        )


def test_tie_break_prefers_delete_then_greater_value(frame):
    tied_events = [
        ("x", START, 0, "set", "p", 1),
        ("x", START, 0, "delete", None, None),
    ]
    tied_events += [("y", START, 0, "set", "q", 1), ("y", START, 0, "set", "p", 2)]
    assert_rows(
        apply_changes(frame(tied_events, EVENT_SCHEMA), make_change_rules(False)),
        [("y", "q", 1)],
    )
    assert_rows(
        apply_changes(frame(tied_events, EVENT_SCHEMA), make_change_rules(True)),
        [("y", "q", 2)],
    )


key_time_pairs = st.tuples(st.sampled_from(["x", "y", None]), event_times)


@given(
    facts=st.sets(key_time_pairs, min_size=20),
    states=st.dictionaries(key_time_pairs, st.sampled_from([None, 1, 2]), min_size=5),
)
def test_as_of_join_matches_brute_force(frame, facts, states):
    def get_value_as_of(key, as_of):
        timestamps = [
            ts
            for state_key, ts in states
            if key is not None and state_key == key and ts <= as_of
        ]
        return states[key, max(timestamps)] if timestamps else None

    joined_df = as_of_join(
        frame(facts, "key string, at timestamp"),
        frame(
            [(*key_time, value) for key_time, value in states.items()],
            "key string, at timestamp, value int",
        ),
        ["key"],
        "at",
    )
    assert_rows(joined_df, [(*fact, get_value_as_of(*fact)) for fact in facts])
