"""Large folders are listed and read on the executors, using a small number of tasks."""

import stat
from pathlib import Path

from stallsight.sources.folders import read_image_folder, write_folder
from tests.support import tuples


def test_folder_round_trip_avoids_driver_side_listing(spark, out):
    cores = spark.sparkContext.defaultParallelism
    # The file contents are synthetic bytes, not valid images.
    files_df = spark.range(100 * cores).selectExpr(
        "concat(id, '.png') as file_name", "binary(string(id)) as content"
    )
    folder = write_folder(files_df, out)
    result_df = read_image_folder(spark, folder)
    assert tuples(result_df, "file_name", "content") == tuples(files_df)
    assert (
        result_df.inputFiles() == [] and result_df.rdd.getNumPartitions() <= 2 * cores
    )
    assert stat.S_IMODE(Path(folder, "0.png").stat().st_mode) == 0o644


def test_reads_only_complete_top_level_files(spark, tmp_path):
    valid_names = [
        ".hidden.png",
        "_first.png",
        "a b%3A.png",
        "at 12:30.png",
        "é[1].png",
    ]
    (tmp_path / "below").mkdir()
    (tmp_path / "broken.png").symlink_to(tmp_path / "absent")
    for name in (
        *valid_names,
        "_SUCCESS",
        ".x.png.crc",
        "x.png._COPYING_",
        "below/x.png",
    ):
        (tmp_path / name).write_bytes(b"made up")
    assert tuples(read_image_folder(spark, str(tmp_path)), "file_name", "content") == [
        (n, b"made up") for n in valid_names
    ]
