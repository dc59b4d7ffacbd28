"""Inject a failure at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from trailmill.sources.filesystem import Folder


class InjectedFailure(Exception):
    pass


@contextmanager
def stopped_before(target: str) -> Iterator[None]:
    """Fail the job in the block just before it renames a folder to a path starting with `target`."""
    original_publish_as = Folder.publish_as

    def fail_or_publish(folder, path):
        if path.startswith(target):
            raise InjectedFailure
        original_publish_as(folder, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Folder, "publish_as", fail_or_publish)
        yield
