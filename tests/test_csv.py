"""CSV round trips keep SQL text exactly; empty strings read back as NULL."""

from collections import Counter

from dtslens.plans import reports
from dtslens.sources.csv import INVENTORY_FILE_SCHEMA, read_csv, read_inventory_files, write_csv, write_inventory_files


def test_inventory_round_trip(spark, odd, tmp_path):
    inv = reports.inventory(spark, odd)
    write_inventory_files(inv, str(tmp_path / "inv"))
    back = read_inventory_files(spark, str(tmp_path / "inv"))
    want = Counter((r.package_id, *[r[c] for c in INVENTORY_FILE_SCHEMA.names]) for r in inv.collect())
    assert Counter(tuple(r) for r in back.collect()) == want


def test_awkward_text_and_hand_written_files(spark, tmp_path):
    # Statements made up for the test: quotes, separators, line breaks, padding, empty and NULL.
    rows = [("a", 'SELECT "x", \'y\' FROM t;\n  -- note  '), ("b", ""), ("c", None), ("d", "  EXEC spRun ")]
    df = spark.createDataFrame(rows, "k string, sql string")
    write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), df.schema)
    want = [(k, None if v == "" else v) for k, v in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(want)
    folder = tmp_path / "files"
    folder.mkdir()
    header = ",".join(INVENTORY_FILE_SCHEMA.names)
    (folder / "Proj_Load +1 \"v\".csv").write_text(header + '\nPackage,Microsoft.Package,Load,,,,,\n'
                                          'Package\\T,Microsoft.ExecuteSQLTask,T,,,,,"EXEC spA\n GO"\n')
    got = {(r.package_id, r.ref_id, r.sql_text) for r in read_inventory_files(spark, str(folder)).collect()}
    name = 'Proj_Load +1 "v"'
    assert got == {(name, "Package", None), (name, "Package\\T", "EXEC spA\n GO")}
