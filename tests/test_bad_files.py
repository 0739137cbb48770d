"""Files that can't be used are reported and stop nothing. All contents are made up and broken on purpose."""

import codecs
import datetime

from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.functions.manifests import is_json_object, manifest_entries
from dtslens.operators.documents import xml_nodes
from dtslens.operators.jobs import job_rows


def test_half_surrogate_pairs_are_undecodable(spark):
    whole = "a\U0001F600b\u4e2d\ud83d\ude00".encode("utf-16-le", "surrogatepass")
    cases = {"pairs": (codecs.BOM_UTF16_LE + whole, True), "high": (codecs.BOM_UTF16_LE + b"a\x00\x3d\xd8b\x00", False),
             "low": (codecs.BOM_UTF16_LE + b"\x00\xdea\x00", False), "end": (codecs.BOM_UTF16_LE + b"a\x00\x3d\xd8", False),
             "big": (codecs.BOM_UTF16_BE + "\U0001F600b".encode("utf-16-be"), True), "big low": (codecs.BOM_UTF16_BE + b"\xde\x00\x00a", False),
             "big high": (codecs.BOM_UTF16_BE + b"\xd8\x3d\x00a", False), "long": (codecs.BOM_UTF16_LE + b"a\x00" * 200_000, True)}
    rows = spark.createDataFrame([(k, bytearray(v)) for k, (v, _) in cases.items()], "name string, content binary")
    got = {r.name: r.ok for r in rows.select("name", tx.decoded_text("content").isNotNull().alias("ok")).collect()}
    assert got == {k: ok for k, (_, ok) in cases.items()}


def test_odd_json_is_read_or_refused():
    assert manifest_entries('{"job\\ud800": {"package_name": "p", "depends_on": ["\\udc00"]}}') == [("job?", "p", ["?"], None)]
    deep = '{"a":' * 100_000
    assert manifest_entries(deep) is None and not is_json_object(deep)


def test_manifests_are_read_in_every_encoding(spark):
    # Manifests made up for the test.
    text = '{"jöb": {"package_name": "p"}}'
    contents = {"plain": text.encode(), "mark": codecs.BOM_UTF8 + text.encode(), "wide": codecs.BOM_UTF16_LE + text.encode("utf-16-le"),
                "latin": text.encode("latin-1"), "cut": text.encode()[:-3], "list": b"[1]", "empty": b""}
    when = datetime.datetime(2026, 1, 1)
    files = spark.createDataFrame([(k, when, when, len(v), bytearray(v)) for k, v in contents.items()],
                                  "path string, modified_at timestamp, landed_at timestamp, length long, content binary")
    assert sorted(tuple(r)[:3] for r in job_rows(files).collect()) == [(k, "jöb", "p") for k in ("latin", "mark", "plain", "wide")]


def test_broken_xml_gives_no_rows_and_good_xml_all(spark):
    rows = [("good", "<a><b/></a>"), ("cut", "<a><b>"), ("entity", '<!DOCTYPE a [<!ENTITY x "y">]><a>&x;</a>'), ("empty", ""), ("null", None)]
    nodes = xml_nodes(spark.createDataFrame(rows, "path string, text string"))
    assert [(r.path, r["count"]) for r in nodes.groupBy("path").count().collect()] == [("good", 2)]


def test_fingerprints_keep_digits_in_any_name(spark):
    row = spark.createDataFrame([("SELECT é1, 12, t2",)], "sql string").select(tx.statement_fingerprint(F.col("sql"))).first()
    assert row[0] == "select é1, 0, t2"
