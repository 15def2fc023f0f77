"""Jobs write below the session's shared folder, in a fresh folder per run."""

from __future__ import annotations

from dropcast.session import job_dir, named_dir, shared_dir


def test_job_folders_live_below_the_shared_folder(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = job_dir(spark, "example"), job_dir(spark, "example")
    assert first != second
    assert first.startswith(f"{base}/dropcast/example/") and second.startswith(f"{base}/dropcast/example/")
    assert named_dir(spark, "reports") == f"{base}/dropcast/reports"
