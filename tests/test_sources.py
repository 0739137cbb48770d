"""Files read straight from a folder tree land in the same layout as the landing tables."""

from dtslens.operators import documents as docs
from dtslens.sources.landing import files_from_disk

# A package made up for the test: one task that calls a child package.
PACKAGE = ('<?xml version="1.0"?><DTS:Executable xmlns:DTS="www.microsoft.com/SqlServer/Dts" DTS:refId="Package" '
           'DTS:ExecutableType="Microsoft.Package" DTS:ObjectName="Load"><DTS:Executables>'
           '<DTS:Executable DTS:refId="Package\\Run" DTS:ExecutableType="Microsoft.ExecutePackageTask" '
           'DTS:ObjectName="Run"><DTS:ObjectData><ExecutePackageTask><PackageName>Child.dtsx</PackageName>'
           '</ExecutePackageTask></DTS:ObjectData></DTS:Executable></DTS:Executables></DTS:Executable>')


def test_folder_tree_reads_as_file_rows(spark, tmp_path):
    project = tmp_path / "My Project"
    (project / "Archive").mkdir(parents=True)
    (project / "Load.dtsx").write_bytes(b"\xef\xbb\xbf" + PACKAGE.encode("utf-8"))
    (project / "Child.dtsx").write_bytes(b"\xff\xfe" + PACKAGE.replace("Load", "Child").encode("utf-16-le"))
    (project / "Archive" / "Old.dtsx").write_bytes(PACKAGE.encode("utf-8"))
    (project / "notes.txt").write_bytes(b"not a package")
    files = files_from_disk(spark, str(tmp_path), "*.dtsx")
    table = {r.path.rsplit("/", 2)[-2] + "/" + r.file_name: r for r in docs.package_table(files).collect()}
    assert set(table) == {"My Project/Load.dtsx", "My Project/Child.dtsx", "Archive/Old.dtsx"}
    assert all(r.parse_ok for r in table.values())
    assert table["My Project/Load.dtsx"].in_scope and not table["Archive/Old.dtsx"].in_scope
    assert table["My Project/Child.dtsx"].package_id == "My Project_Child"
