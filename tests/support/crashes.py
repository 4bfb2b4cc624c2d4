"""Fault injection for simulating a job crash at a specific commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from starload.warehouse.folder import EMPTY_VERSION, Version, VersionedFolder


@contextmanager
def crash_at_commit(folder_name: str, after: bool = False) -> Iterator[None]:
    """Inject a crash just before (or ``after``) rows are committed to ``folder_name`` and assert that the job fails."""
    original_publish = VersionedFolder.publish

    def publish_with_crash(
        folder: VersionedFolder, base: Version, *args: object
    ) -> Version:
        if base == EMPTY_VERSION or not folder.path.endswith(f"/{folder_name}"):
            return original_publish(folder, base, *args)
        if after:
            original_publish(folder, base, *args)
        raise OSError("planned crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(VersionedFolder, "publish", publish_with_crash)
        yield
