"""Packages and scripts are made up for the tests."""

import os

from handmade import call, package, rows, sql

from dtslens.plans import jobs

FILES = {
    "Sales/Up + one.dtsx": package(call("a", "Down.dtsx"), call("b", "Gone.dtsx"), sql("c", "EXEC spFound"), sql("d", "EXEC spLost")),
    "Sales/Down.dtsx": package(sql("a", "SELECT 1 FROM dbo.x")), "Stock/Other.dtsx": package(), "Stock/Broken.dtsx": "<broken",
    "Sales/Project.params": '<S:Parameters xmlns:S="www.microsoft.com/SqlServer/SSIS"><S:Parameter><S:Properties>' + "<S:Property/>" * 6
                            + "<S:Property>a; b;</S:Property></S:Properties></S:Parameter></S:Parameters>",
    "Scripts/dbo.spFound.sql": "UPDATE dbo.y SET a = 1"}


def write(root):
    for name, text in FILES.items():
        os.makedirs(root / os.path.dirname(name), exist_ok=True)
        (root / name).write_text(text)
    return str(root)


def test_summary_and_reports_of_a_folder(spark, tmp_path):
    weights = spark.createDataFrame([("Microsoft.ExecuteSQLTask", 1)], "executable_type string, difficulty long")
    root, out = write(tmp_path / "a folder"), str(tmp_path / "out")
    got = jobs.folder_assessment(spark, root, weights, out=out)
    up, down = ("/Sales/Up + one.dtsx", "Sales_Up + one", 2), ("/Sales/Down.dtsx", "Sales_Down", 1)
    assert rows(got) == sorted([(*up, 2, 1, 1, 1), (*down, 0, 0, 0, 1), ("/Stock/Other.dtsx", "Stock_Other", None, 0, 0, 0, 0)], key=repr)
    assert rows(spark.read.parquet(f"{out}/connection_values")) == [("/Sales/Project.params", 0, "Project.params", ["a", " b", ""])]
    assert spark.read.json(f"{out}/documents").count() == 3 and spark.read.parquet(f"{out}/inventory").count() == 8

    chosen = jobs.folder_assessment(spark, root, weights, keywords=["UP + O", "nowhere"])
    assert rows(chosen) == [(*up, 2, 2, 1, 1)]
    assert jobs.folder_assessment(spark, root, weights, keywords=["a folder"]).count() == 0
