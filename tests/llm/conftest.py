from __future__ import annotations

import pytest

from nightaudit.llm import frames


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(
    request: pytest.FixtureRequest, configure, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with broadcast joins enabled, then disabled to simulate a large corpus."""
    if request.param == "shuffle":
        monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
