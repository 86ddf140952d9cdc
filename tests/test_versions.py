from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rollcall.session import (
    new_scratch_path,
    get_shared_folder,
    stage,
    temporary_stages,
)
from rollcall.sources.versions import Versions, publish_table
from tests.compare import collect_sorted_rows


def test_version_is_visible_only_after_commit(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    assert store.read_latest("numbers") is None
    publish_table(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(KeyboardInterrupt), store.publish() as draft:
        draft.write("numbers", spark.range(5))
        assert collect_sorted_rows(store.read_latest("numbers")) == [(0,)]
        raise KeyboardInterrupt
    assert store.numbers() == [1]

    publish_table(spark.range(7, 8), str(tmp_path), "numbers")
    assert collect_sorted_rows(store.read_latest("numbers")) == [(7,)]
    assert collect_sorted_rows(store.read_all("numbers")) == [(0,), (7,)]


def test_committed_version_cannot_be_republished(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    with store.publish(3) as draft:
        draft.facts["writer"] = "first"
    with pytest.raises(FileExistsError), store.publish(3) as draft:
        draft.facts["writer"] = "second"
    assert store.latest().facts == {"writer": "first"}


def test_read_all_widens_id_type_across_versions(spark, tmp_path):
    publish_table(spark.range(1).selectExpr("int(id) AS id"), str(tmp_path), "ids")
    publish_table(spark.range(2**31, 2**31 + 1), str(tmp_path), "ids")
    assert collect_sorted_rows(Versions(spark, str(tmp_path)).read_all("ids")) == [
        (0,),
        (2**31,),
    ]


def test_scratch_path_uses_session_checkpoint_dir():
    def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/rollcall/x-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def test_temporary_stages_deletes_only_tables_staged_in_scope(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_df = stage(spark.range(3), "outside")
    with temporary_stages():
        inner_dir = get_table_dir(stage(outer_df, "inside"))
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_df.count() == 3
