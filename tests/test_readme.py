"""Tests that the README code examples run as written."""

import re
from datetime import UTC, datetime
from pathlib import Path

from tests.comparison import assert_rows
from tillhouse.sources.landing import StreamReplay


def test_library_examples(spark, frame, tmp_path):
    records = [
        (1, 1, "insert", "Mango", 10.0),
        (2, 1, "insert", "Lime", 0.0),
        (1, 2, "update", None, 20.0),
    ]
    events_df = frame(
        [
            (key, datetime(2025, 1, day, tzinfo=UTC), *rest, 0)
            for key, day, *rest in records
        ],
        "id int, changed_at timestamp, op string, name string, price double, batch_no int",
    )
    replay = StreamReplay(events_df, f"{tmp_path}/landing")
    list(replay.deliveries())
    namespace = {
        "spark": spark,
        "folder": str(tmp_path),
        "events": events_df,
        "event_stream": replay.stream(),
    }

    readme = (Path(__file__).parents[1] / "README.md").read_text()
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)

    for variable_name in ("today", "kept", "before"):
        assert_rows(namespace[variable_name], [(1, "Mango", 20.0), (2, "Lime", 0.0)])
    assert_rows(namespace["changes"].select("price"), [(20.0,), (22.0,)])
    assert_rows(namespace["set_aside"], [(2, "Lime", 0.0, "priced")])
