"""Text and collection sources on small made-up inputs."""

from __future__ import annotations

import os
import tempfile

from sluice.plans import sources
from sluice.sources.collection import collection_source


def test_text_scan_line_rules(spark):
    folder = tempfile.mkdtemp(prefix="text-scan-")
    os.makedirs(os.path.join(folder, "gw", "day"))
    with open(os.path.join(folder, "gw", "day", "a.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("one\r\n\r\ntwo\r\r\n\tthree  \nmid\rdle\n")
    rows = sorted((r.file_path, r.value) for r in sources.text_scan(spark, folder).collect())
    assert rows == sorted([("/gw/day/a.txt", v) for v in ["one", "", "two\r", "\tthree  ", "mid\rdle"]])


def test_text_stream_keeps_carriage_returns(spark):
    folder = tempfile.mkdtemp(prefix="text-stream-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("one\r\ntwo\n")
    assert sorted(r.value for r in sources.text_stream(spark, folder).collect()) == ["one\r", "two"]


def test_text_stream_reads_each_file_once(spark):
    folder = tempfile.mkdtemp(prefix="text-stream-")
    for i in range(3):
        with open(os.path.join(folder, f"f{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(f"line {i}\nsecond {i}\n")
    rows = sorted(r.value for r in sources.text_stream(spark, folder).collect())
    assert rows == sorted([f"line {i}" for i in range(3)] + [f"second {i}" for i in range(3)])


def test_collection_keeps_list_order(spark):
    records = [("b", 2.0), ("a", None), ("a", None), ("c", 1.0)]
    df = collection_source(spark, records, "sensor string, temp double")
    assert [(r.seq, r.sensor, r.temp) for r in df.orderBy("seq").collect()] == [
        (0, "b", 2.0), (1, "a", None), (2, "a", None), (3, "c", 1.0)]
