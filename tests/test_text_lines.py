"""Line numbers of text files that are split over many tasks."""

from __future__ import annotations

import os

import pytest

from pulpline.sources.files import read_text_lines


@pytest.mark.parametrize("split", ["7b", "64b", "1m"])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split):
    texts = {"long.txt": "".join(f"line {i}\t{'é' * (i % 40)}\r\n" for i in range(400)), "open.txt": "a\n\nb", "blank.txt": "\n\n\n", "none.txt": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for c in before:
        spark.conf.set(c, split)
    try:
        lines = read_text_lines(spark, str(tmp_path))
        assert split == "1m" or lines.rdd.getNumPartitions() > 20
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines.collect()}
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
    assert got == {(name, i): line for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n")) if text}
