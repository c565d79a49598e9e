from contextlib import contextmanager

import pytest

from reachpoint.sources.files import Folder


@pytest.fixture
def stopped_at(monkeypatch):
    """Inject a failure between a given table write and its commit, and assert the job raises."""
    original_create = Folder.create

    @contextmanager
    def fail_before_commit(table: str, write: int):
        def create_or_raise(folder, name, text):
            if folder.path.endswith(f"/{table}") and name.endswith(
                f"{write:010d}.json"
            ):
                raise InterruptedError("stopped by the test")
            original_create(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create", create_or_raise)
            yield

    return fail_before_commit
