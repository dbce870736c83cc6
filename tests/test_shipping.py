"""Test jobs with Python tasks on executors that do not have the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import stationqc

APPLICATION_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from stationqc.models.clipping import sigma_clip
from stationqc.session import session_builder
from stationqc.sources.named_files import FileNames, write_text_files
from stationqc.sources.station_csv import describe_csv_files

settings = {"spark.ui.enabled": False, "spark.sql.shuffle.partitions": 2, "spark.stationqc.splitBytes": 16}
spark = session_builder().master("local[2]").config(map=settings).getOrCreate()
rows = spark.range(21).selectExpr("'A' AS station", "double(id DIV 20) AS x", "string(id) AS line")
write_text_files(rows, "out", FileNames(["station"], "{station}.csv"), ["line"])
print(sigma_clip(rows, ["station"], "x").first().removed, describe_csv_files(spark, "out").first().records)
"""


def test_task_code_is_shipped_to_executors(tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        str(Path(stationqc.__file__).parents[1]),
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.split()[-2:] == ["1", "20"], result.stderr[-3000:]
