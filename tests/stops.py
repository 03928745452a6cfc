"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tradegrain.sources.published import ReleaseLog


@contextmanager
def stopped_before_publishing(root: object) -> Iterator[None]:
    """Inject a failure between writing and publishing the output at `root`, and assert that the block raises it."""
    original_publish = ReleaseLog.publish

    def failing_publish(
        release_log: ReleaseLog, previous: dict, folders: list[str], **details: object
    ) -> None:
        if release_log.root == str(root) and folders:
            raise RuntimeError("stopped by the test")
        original_publish(release_log, previous, folders, **details)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(ReleaseLog, "publish", failing_publish)
        yield
