"""ARC files as crawlers left them: spaces in URLs, short dates, name server records, damaged headers."""

from cofollow.llm import web_archives
from cofollow.llm.staging import start_run


def arc(*records):
    """A made-up version 1 archive of ``(header line without length, body, length as written)``."""
    version = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    parts = [b"filedesc://x.arc 0.0.0.0 19990101000000 text/plain %d\n%s\n" % (len(version), version)]
    return b"".join(parts + [f"{head} {len(body) if length is None else length}\n{body}\n".encode() for head, body, length in records])


def test_damaged_records_are_reported_and_the_rest_converted(spark):
    content = arc(
        ("http://a/with some space 192.0.2.1 19990203040506 text/html", "<p>one</p>", None),
        ("http://a/short 192.0.2.1 199902 text/html", "<p>two</p>", None),
        ("http://a/length 192.0.2.1 19990203040506 text/html", "lost\nlines\n", "many"),
        ("dns:a.example 192.0.2.1 19990203040506 text/dns", "a.example. 60 IN A 192.0.2.1", None),
        ("http://a/date 192.0.2.1 19991399 text/html", "x", None),
        ("http://a/again 192.0.2.1 19990203040506 text/html", "<p>one</p>", None),
        ("http://a/cut 192.0.2.1 19990203040506 text/html", "rest", 4000),
    )
    archives = spark.createDataFrame([("x.arc", content), ("none.arc", b"no archive at all")], "path string, content binary")
    records = web_archives.converted(archives)
    assert [(r.url, r.date, bytes(r.payload)) for r in records.collect()] == [
        ("http://a/with some space", "1999-02-03T04:05:06Z", b"<p>one</p>"), ("http://a/short", "1999-02-01T00:00:00Z", b"<p>two</p>"),
        ("dns:a.example", "1999-02-03T04:05:06Z", b"a.example. 60 IN A 192.0.2.1"), ("http://a/again", "1999-02-03T04:05:06Z", b"<p>one</p>"),
    ]
    assert sorted((r.line.split(" ")[0], r.problem) for r in web_archives.unreadable(archives).collect()) == [
        ("http://a/cut", "record is cut off"), ("http://a/date", "date is not valid"), ("http://a/length", "length is not a number"), ("no", "length is not a number"),
    ]
    path = start_run(spark, "test")
    web_archives.write_warc(web_archives.with_revisits(records, "date"), path)
    back = web_archives.read_warc(spark, path, "Content-Type").collect()
    assert sorted((r.record_type, r.payload_bytes, r.header) for r in back if r.record_type != "revisit") == [
        ("resource", 28, None), ("response", 10, "text/html"), ("response", 10, "text/html"),
    ]
    assert [r.refers_to is not None for r in back if r.record_type == "revisit"] == [True]
