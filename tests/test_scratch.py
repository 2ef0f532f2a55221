"""Tests that staging tables are cleaned up when a micro-batch ends, even if it is interrupted."""

import pytest

from tests.support import shared_folder
from ticketlake.sources.files import Location
from ticketlake.sources.scratch import materialize, short_lived_stages


def test_interrupt_during_staging_leaves_no_directory(spark, tmp_path, monkeypatch):
    original_make_folder = Location.make_folder

    def make_folder_then_interrupt(location: Location) -> None:
        original_make_folder(location)
        raise InterruptedError

    monkeypatch.setattr(Location, "make_folder", make_folder_then_interrupt)
    with shared_folder(spark, str(tmp_path)), pytest.raises(
        InterruptedError
    ), short_lived_stages():
        materialize(spark.range(1))
    assert not list(tmp_path.iterdir())
