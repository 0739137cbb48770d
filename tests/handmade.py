"""Landing folders with packages, connections, scripts and manifests made up for a test."""

import datetime
import json
import os
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

DTS = 'xmlns:DTS="www.microsoft.com/SqlServer/Dts"'
START = datetime.datetime(2026, 1, 1)


def task(kind, ref, inner=""):
    return f'<DTS:Executable DTS:refId={quoteattr(ref)} DTS:ExecutableType="{kind}" DTS:ObjectName="x">{inner}</DTS:Executable>'


def sql(ref, statement="", connection=None):
    guid = f' S:Connection="{connection}"' if connection is not None else ""
    return task("Microsoft.ExecuteSQLTask", ref, '<DTS:ObjectData><S:SqlTaskData xmlns:S="sql"' + guid
                + f" S:SqlStatementSource={quoteattr(statement)}/></DTS:ObjectData>")


def call(ref, package):
    return task("Microsoft.ExecutePackageTask", ref, f"<DTS:ObjectData><ExecutePackageTask><PackageName>{package}</PackageName>"
                "</ExecutePackageTask></DTS:ObjectData>")


def group(ref, *tasks, order=()):
    return task("STOCK:SEQUENCE", ref, body(*tasks, order=order))


def body(*tasks, order=()):
    edges = "".join(f'<DTS:PrecedenceConstraint DTS:From="{a}" DTS:To="{b}"/>' for a, b in order)
    return f"<DTS:Executables>{''.join(tasks)}</DTS:Executables><DTS:PrecedenceConstraints>{edges}</DTS:PrecedenceConstraints>"


def package(*tasks, order=()):
    return task("Microsoft.Package", "Package", body(*tasks, order=order)).replace("<DTS:Executable ", f"<DTS:Executable {DTS} ", 1)


def managers(**strings):
    """A connection file; names are GUIDs."""
    each = "".join(f'<DTS:ConnectionManager DTS:DTSID="{{{g}}}"><DTS:ObjectData><DTS:ConnectionManager DTS:ConnectionString={quoteattr(s)}/>'
                   "</DTS:ObjectData></DTS:ConnectionManager>" for g, s in strings.items())
    return f"<DTS:ConnectionManagers {DTS}>{each}</DTS:ConnectionManagers>"


def landing(folder, **tables):
    """Write file tables: path to content, or rows (path, modified, landed, content) with days from the first of January."""
    os.makedirs(folder, exist_ok=True)
    for name in ("package_files", "param_files", "connection_files", "procedure_files", "job_manifests"):
        rows = tables.get(name, {})
        rows = [(p, 0, 0, c) for p, c in rows.items()] if isinstance(rows, dict) else rows
        rows = [(p, *(START + datetime.timedelta(days=d) for d in days), len(c), c)
                for p, *days, c in ((p, a, b, (c if isinstance(c, str) else json.dumps(c)).encode()) for p, a, b, c in rows)]
        columns = list(zip(*rows)) or [[]] * 5
        stamp = pa.timestamp("us")
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), stamp, stamp, pa.int64(), pa.binary()))],
                                names=["path", "modified_at", "landed_at", "length", "content"]), f"{folder}/{name}.parquet")
    weights = {"Microsoft.ExecuteSQLTask": 1, "Microsoft.ExecutePackageTask": 3, "Microsoft.Package": 0, "STOCK:SEQUENCE": 0}
    pq.write_table(pa.table({"executable_type": list(weights), "difficulty": list(weights.values())}), f"{folder}/executable_weights.parquet")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)
