"""Intermediate tables in the shared folder."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path

from loglens.session import discard_sources, file_system, materialize, new_work_path, work_folder


def test_only_intermediate_tables_are_discarded(spark, tmp_path):
    def tables():
        fs, path = file_system(spark, work_folder(spark))
        return {status.getPath().getName() for status in fs.listStatus(path)}

    delivered = str(tmp_path / "delivered")
    spark.range(5).write.parquet(delivered)
    new_work_path(spark, "unused")
    before = tables()
    a, b = materialize(spark.range(3), "a"), materialize(spark.range(9), "b")
    joined = a.join(spark.read.parquet(delivered), "id").unionAll(b)
    kept = materialize(joined, "kept")
    discard_sources(joined)
    assert {name.split("-")[0] for name in tables() - before} == {"kept"}
    assert kept.count() == 12 and spark.read.parquet(delivered).count() == 5


def test_kept_tables_leave_no_shuffle_files(spark):
    local = Path(spark.conf.get("spark.local.dir", tempfile.gettempdir()))
    shuffled = lambda: set(local.glob("blockmgr-*/*/shuffle_*.data"))
    before = shuffled()
    kept = materialize(spark.range(1000).repartition(3, "id"), "dealt")
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert kept.count() == 1000
