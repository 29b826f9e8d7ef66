"""Archives open the paths that Spark users write."""

import pytest
from pyarrow import fs

from tabkit.llm import archive


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_every_name_of_s3_is_known(monkeypatch, scheme):
    asked = []
    monkeypatch.setattr(archive.fs, "FileSystem", type("Named", (), {"from_uri": staticmethod(asked.append)}))
    archive.open_store(f"{scheme}://bucket/archives/s3a://x")
    assert asked == ["s3://bucket/archives/s3a://x"]


def test_local_paths_stay(tmp_path):
    store, path = archive.open_store(f"file://{tmp_path}")
    assert isinstance(store, fs.LocalFileSystem) and path == str(tmp_path)
