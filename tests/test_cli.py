"""The command line runs the jobs end to end."""

import os

from furrow.__main__ import main


def test_clean_and_load_from_the_command_line(spark, data_root, scratch_dir, capsys):
    tables = os.path.join(data_root, "sf0.001")
    main(["clean", "--tables", tables, "--out", scratch_dir])
    assert "cleaned rows:" in capsys.readouterr().out
    assert spark.read.parquet(os.path.join(scratch_dir, "crop_yield_cleaned")).count() == spark.read.parquet(
        os.path.join(tables, "crop_yield_raw.parquet")
    ).count()
    main(["load", "--tables", tables, "--out", os.path.join(scratch_dir, "load")])
    assert os.path.isdir(os.path.join(scratch_dir, "load", "quarantine"))
