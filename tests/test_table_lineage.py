"""Clean table lineage on statements written for the test: comments, brackets, reads and writes."""

from dtslens.operators.tables import procedure_table_lineage, table_accesses


def test_reads_writes_and_comments(spark):
    # Statements made up for the test.
    statements = [
        ("p1", "-- FROM dbo.commented_out\nINSERT INTO [EDW].[dbo].[fact_sales] (a) SELECT a FROM stage.sales s "
               "JOIN [dim] d ON d.id = s.id"),
        ("p2", "/* UPDATE dbo.hidden\n spanning lines */ UPDATE dbo.customers SET x = 1"),
        ("p3", "truncate table Ops.dbo.[load log]; delete from audit_runs where id = 1"),
        ("p4", None),
    ]
    df = spark.createDataFrame(statements, "path string, sql_text string")
    got = {tuple(r) for r in table_accesses(df, ["path"]).collect()}
    assert got == {
        ("p1", "write", "EDW", "dbo", "fact_sales"),
        ("p1", "read", None, "stage", "sales"),
        ("p1", "read", None, None, "dim"),
        ("p2", "write", None, "dbo", "customers"),
        ("p3", "write", "Ops", "dbo", "load log"),
        ("p3", "write", None, None, "audit_runs"),
    }


def test_names_strings_aliases_and_merge(spark):
    # Statements made up for the test, with the accesses they must give.
    cases = [
        ("SELECT 1 FROM master..calendar", {("read", "master", None, "calendar")}),
        ("SELECT 1 FROM srv.db.dbo.orders", {("read", "db", "dbo", "orders")}),
        ("SELECT 1 FROM [dw].[my.table]", {("read", None, "dw", "my.table")}),
        ("SELECT 1 FROM dbo.a x, dbo.b y WHERE x.i = y.i", {("read", None, "dbo", "a"), ("read", None, "dbo", "b")}),
        ("SELECT '--x' FROM dbo.a", {("read", None, "dbo", "a")}),
        ("SELECT 'it''s FROM dbo.no' FROM dbo.a -- don't\n JOIN b ON 1 = 1", {("read", None, "dbo", "a"), ("read", None, None, "b")}),
        ("WITH c AS (SELECT 1 FROM dbo.a), d (k) AS (SELECT 2 FROM c) SELECT * FROM d", {("read", None, "dbo", "a")}),
        ("DELETE t FROM dbo.tgt t JOIN dbo.old o ON o.i = t.i", {("write", None, "dbo", "tgt"), ("read", None, "dbo", "old")}),
        ("UPDATE t SET x = 1 FROM dbo.src s INNER JOIN dbo.tgt AS t ON s.i = t.i", {("write", None, "dbo", "tgt"), ("read", None, "dbo", "src")}),
        ("MERGE dbo.tgt USING dbo.src s ON 1 = 1 WHEN MATCHED THEN UPDATE SET x = 1 WHEN NOT MATCHED THEN INSERT (x) VALUES (1);",
         {("write", None, "dbo", "tgt"), ("read", None, "dbo", "src")}),
        ("SELECT * INTO #t FROM dbo.a WITH (NOLOCK), @v JOIN dbo.split(1) f ON 1 = 1", {("read", None, "dbo", "a")}),
        ("SELECT 1 FROM (SELECT 1 FROM dbo.x) d, dbo.b", {("read", None, "dbo", "x"), ("read", None, "dbo", "b")}),
        ("SELECT a, b FROM dbo.a x JOIN dbo.c z ON x.i = CASE WHEN z.i = f(1, 2) THEN 1 END, dbo.b y ORDER BY a, b",
         {("read", None, "dbo", t) for t in "abc"}),
        ("SELECT 1 FROM dbo.a AS x WITH (INDEX(ix)), dbo.b", {("read", None, "dbo", "a"), ("read", None, "dbo", "b")}),
        ("DELETE TOP (5) FROM dbo.a", {("write", None, "dbo", "a")}),
        ("SELECT 1 FROM orders; WITH orders AS (SELECT 1 FROM dbo.o) SELECT 1 FROM orders", {("read", None, None, "orders"), ("read", None, "dbo", "o")}),
        ("SELECT (1 FROM dbo.a", {("read", None, "dbo", "a")}),
        ("INSERT INTO t SELECT * FROM t", {("write", None, None, "t"), ("read", None, None, "t")}),
    ]
    rows = [(str(k), sql) for k, (sql, _) in enumerate(cases)]
    got = table_accesses(spark.createDataFrame(rows, "path string, sql_text string"), ["path"]).collect()
    for k, (sql, expected) in enumerate(cases):
        assert {tuple(r)[1:] for r in got if r.path == str(k)} == expected, sql


def test_procedures_have_the_tables_of_those_they_call(spark):
    # Scripts made up for the test.
    bodies = [
        ("1", "spLoad", "EXEC dbo.spClean; SELECT 1 FROM [EDW]..[A] -- EXEC spHidden"),
        ("2", "spClean", "DELETE FROM dbo.a; exec spLog"),
        ("3", "spLog", "INSERT INTO dbo.log SELECT 'EXEC spHidden' FROM dbo.a; EXEC spClean"),
        ("4", "spHidden", "TRUNCATE TABLE dbo.hidden"),
        ("0", "spHidden", "SELECT 1 FROM dbo.older"),
        ("5", None, "SELECT 1 FROM dbo.scratch"),
    ]
    got = procedure_table_lineage(spark.createDataFrame(bodies, "path string, procedure_name string, sql_text string"))
    assert {tuple(r) for r in got.collect()} == {
        ("spLoad", "edw..a", "read", 0), ("spLoad", "dbo.a", "write", 1), ("spLoad", "dbo.log", "write", 2), ("spLoad", "dbo.a", "read", 2),
        ("spClean", "dbo.a", "write", 0), ("spClean", "dbo.log", "write", 1), ("spClean", "dbo.a", "read", 1),
        ("spLog", "dbo.log", "write", 0), ("spLog", "dbo.a", "read", 0), ("spLog", "dbo.a", "write", 1),
        ("spHidden", "dbo.hidden", "write", 0),
    }
