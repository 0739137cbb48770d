"""Random task trees rendered as package XML survive shredding and inventory extraction."""

from collections import Counter
from xml.sax.saxutils import quoteattr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dtslens.operators import documents as docs
from dtslens.operators import inventory as inv

DTS = "www.microsoft.com/SqlServer/Dts"

# Names and statements made up for the test, with characters XML must escape.
texts = st.text(alphabet=st.sampled_from(list("ab Z_&<>'\"\t\n.;é漢")), min_size=1, max_size=12)

leaf = st.one_of(
    st.tuples(st.just("Microsoft.ExecuteSQLTask"), texts, st.one_of(st.none(), texts)),
    st.tuples(st.just("Microsoft.Pipeline"), texts, st.lists(texts, min_size=0, max_size=3)),
    st.tuples(st.just("Microsoft.ScriptTask"), texts, st.none()),
)
trees = st.recursive(leaf, lambda kids: st.tuples(st.just("STOCK:SEQUENCE"), texts, st.lists(kids, max_size=3)),
                     max_leaves=8)


def _a(v):
    return quoteattr(v).replace("\n", "&#xA;").replace("\t", "&#x9;")


def render(path, tasks):
    """Package XML for ``tasks`` and the inventory rows it must give."""
    rows = []
    package_id = "proj_" + path.rsplit("/", 1)[1][: -len(".dtsx")]

    def node(task, parent_ref, i):
        kind, name, extra = task
        ref = f"{parent_ref}\\T{i}"
        head = (f'<DTS:Executable DTS:refId={_a(ref)} DTS:ExecutableType="{kind}" '
                f'DTS:ObjectName={_a(name)}>')
        if kind == "STOCK:SEQUENCE":
            rows.append((path, package_id, ref, kind, name, None, None, None, None, None))
            inner = "".join(node(c, ref, j) for j, c in enumerate(extra))
            return f"{head}<DTS:Executables>{inner}</DTS:Executables></DTS:Executable>"
        if kind == "Microsoft.Pipeline":
            comps = "".join(f'<component componentClassID="C{k}" name={_a(c)} />' for k, c in enumerate(extra))
            rows.extend((path, package_id, ref, kind, name, f"C{k}", None, None, c, None)
                        for k, c in enumerate(extra))
            return f"{head}<DTS:ObjectData><pipeline><components>{comps}</components></pipeline>" \
                   f"</DTS:ObjectData></DTS:Executable>"
        if kind == "Microsoft.ExecuteSQLTask" and extra is not None:
            rows.append((path, package_id, ref, kind, name, None, None, None, None, extra))
            return (f'{head}<DTS:ObjectData><SQLTask:SqlTaskData SQLTask:SqlStatementSource={_a(extra)} />'
                    f"</DTS:ObjectData></DTS:Executable>")
        rows.append((path, package_id, ref, kind, name, None, None, None, None, None))
        return f"{head}</DTS:Executable>"

    body = "".join(node(t, "Package", i) for i, t in enumerate(tasks))
    rows.insert(0, (path, package_id, "Package", "Microsoft.Package", "Pkg", None, None, None, None, None))
    xml = (f'<?xml version="1.0"?><DTS:Executable xmlns:DTS="{DTS}" '
           f'xmlns:SQLTask="www.microsoft.com/sqlserver/dts/tasks/sqltask" DTS:refId="Package" '
           f'DTS:ExecutableType="Microsoft.Package" DTS:ObjectName="Pkg"><DTS:Executables>{body}'
           f"</DTS:Executables></DTS:Executable>")
    return xml, rows


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(packages=st.lists(st.lists(trees, max_size=4), min_size=1, max_size=3))
def test_rendered_tasks_come_back(spark, packages):
    docs_rows, want = [], []
    for i, tasks in enumerate(packages):
        xml, rows = render(f"/landing/ssis/proj/p{i}.dtsx", tasks)
        docs_rows.append((f"/landing/ssis/proj/p{i}.dtsx", xml))
        want.extend(rows)
    frame = spark.createDataFrame(docs_rows, "path string, text string")
    nodes = docs.xml_nodes(frame, inv.INVENTORY_TAGS)
    got = [tuple(r) for r in inv.inventory(nodes).collect()]
    normalise = [tuple(None if v == "" else v for v in r) for r in want]
    assert Counter(got) == Counter(normalise)
