import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import tradegrain
from tests.llm.test_secret_scan import finding
from tradegrain.llm.__main__ import JOBS

RUN_ALL_JOBS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tradegrain.llm.__main__ import JOBS, main
from tradegrain.session import build_session
build_session("local[2]", {"spark.sql.shuffle.partitions": "2", "spark.log.level": "ERROR"})
for job in JOBS:
    main([job.__name__, "--data", ".", "--out", job.__name__])
"""


def test_all_jobs_run_without_package_installed_on_workers(sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(map(finding, range(100)))),
        tmp_path / "findings.parquet",
    )
    command = [
        sys.executable,
        "-c",
        RUN_ALL_JOBS_SCRIPT,
        str(Path(tradegrain.__file__).parents[1]),
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
        timeout=600,
    )
    assert all(pq.read_table(tmp_path / job.__name__).num_rows for job in JOBS)
