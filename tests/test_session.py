from types import SimpleNamespace

import pytest

from claimlake.session import (
    SHARED_FOLDER_SETTING,
    map_concurrently,
    materialize,
    get_shared_folder,
)
from tests.builders import local_path


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a SparkSession stub with only the attributes that ``get_shared_folder`` uses."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=settings.get, set=settings.__setitem__),
    )


def test_shared_folder_uses_configured_path():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///work/"})
        )
        == "hdfs:///work"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_session(master, {}))


def test_local_session_creates_and_reuses_default_shared_folder():
    session = make_fake_session("local[2]", {})
    assert get_shared_folder(session) == get_shared_folder(session)


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(5, numPartitions=1), "numbers")
    (file,) = df.inputFiles()
    assert (
        local_path(file).is_relative_to(local_path(get_shared_folder(spark)))
        and df.count() == 5
    )


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])
