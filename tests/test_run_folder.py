"""Where a job's tables go, by the session's settings."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from wasteflow.plans.context import output_root


def session(master, **conf):
    conf = {k.replace("_", "."): v for k, v in conf.items()}
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))


def test_output_folder_falls_back_in_order():
    both = dict(spark_checkpoint_dir="s3a://b/c", spark_sql_warehouse_dir="file:/w")
    assert output_root(session("yarn", wasteflow_output_dir="s3a://b/out/", **both)) == "s3a://b/out"
    assert output_root(session("yarn", **both)) == "s3a://b/c/wasteflow"
    assert output_root(session("local[8]", spark_sql_warehouse_dir="file:/w")) == "file:/w/wasteflow"


@pytest.mark.parametrize("warehouse", ["file:/w", "/w"])
def test_cluster_needs_a_shared_folder(warehouse):
    with pytest.raises(ValueError, match="shared"):
        output_root(session("spark://host:7077", spark_sql_warehouse_dir=warehouse))
