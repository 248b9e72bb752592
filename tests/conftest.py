"""The Spark session that all tests share."""

from __future__ import annotations

import os
import tempfile

import pytest

from clickcart.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickcart-tests-")
    session = build_session(
        "local[4]",
        app="clickcart-tests",
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        # A zone other than UTC proves that times never depend on the session zone.
        spark__sql__session__timeZone="America/New_York",
        spark__sql__shuffle__partitions="8",
        spark__driver__memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
