"""Year folders that fill between runs; the workbooks are made up for the tests."""

from __future__ import annotations

import pathlib

from sheetflow.session import new_run_dir
from sheetflow.streaming.folder_stream import FolderLoad
from tests.test_price_load import book


def test_each_file_loads_once_and_late_folders_count(spark):
    folder, root = pathlib.Path(new_run_dir(spark, "folders")), new_run_dir(spark, "load")

    def put(path: str, content: bytes) -> None:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)

    put("2021/old.xlsx", book("old", 1))
    FolderLoad(spark, str(folder), root).run()
    assert FolderLoad(spark, str(folder), root).table().count() == 0
    put("2022/a b.xlsx", book("a", 2))
    put("2022/UPPER.XLSX", book("upper", 1))
    put("2022/deep/c.xlsx", book("deep", 1))
    put("2022/bad.xlsx", b"not a workbook")
    FolderLoad(spark, str(folder), root).run()
    put("2023/b.xlsx", book("b", 1))
    for _ in range(2):
        load = FolderLoad(spark, str(folder), root)
        load.run(files_per_batch=1)
    rows = sorted(tuple(r) for r in load.table().select("_path", "produto").collect())
    assert [r[1] for r in rows] == ["a0", "a1", "b0"] and rows[2][0] == "2023/b.xlsx", rows
    assert rows[0][0] == "2022/a b.xlsx"
    assert [(r.path, r.level) for r in load.rejects().collect()] == [("2022/bad.xlsx", "file")]
    assert load.table().select("id").distinct().count() == 3
