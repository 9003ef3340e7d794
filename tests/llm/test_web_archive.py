import re

from orderlens.llm import web_archive

SCHEMA = "record_id string, target_uri string, date string, payload_digest string, content string, type string"
#: Made up for the test.
PAGE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-A: b\r\n\r\n<html><head><title>A &amp; b</title><script>x<y</script></head>"
    "<body><!-- no --><h1>Hé</h1><p>1 &lt; 2 &amp;\n three<br>four <a href='/x?a=1&amp;b'>li<b>nk</b></a></p></body></html>"
)


def test_records_keep_links_headers_and_digests(spark, tmp_path):
    rows = [
        ("<urn:1>", "http://a.example/", "2024-01-01T00:00:00Z", "sha1:ABC", PAGE, "x"), ("<urn:2>", None, None, None, None, None),
        ("<urn:3>", "http://b.example/i", None, None, "HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\nxx", None),
        ("<urn:4>", "http://b.example/t", None, None, "HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\na <b>", None),
    ]
    out = web_archive.derivatives(spark.createDataFrame(rows, SCHEMA))
    found = {(r.refers_to, r.type): r for r in out.collect()}
    assert set(found) == {("<urn:1>", "metadata"), ("<urn:1>", "conversion"), ("<urn:2>", "metadata"), ("<urn:3>", "metadata"), ("<urn:4>", "metadata"), ("<urn:4>", "conversion")}
    page, meta = found["<urn:1>", "conversion"], found["<urn:1>", "metadata"]
    assert page.content == "Hé\n1 < 2 &\nthree\nfour link"
    assert found["<urn:4>", "conversion"].content == "a <b>"
    assert page.source_digest == meta.source_digest == "sha1:ABC"
    assert "source-header: X-A: b\r\n" in meta.content and "title: A & b\r\n" in meta.content and "outlink: /x?a=1&b\r\n" in meta.content
    for r in found.values():
        assert r.content_length == len(r.content.encode()) and r.block_digest == web_archive.digest(r.content)

    web_archive.write_archive(out.coalesce(1), str(tmp_path / "warc"))
    import gzip

    data = gzip.open(next((tmp_path / "warc").glob("*.gz"))).read()
    ids, at = [], 0
    while at < len(data):  # a reader that trusts the lengths finds every record
        head = data[at : data.index(b"\r\n\r\n", at)].decode()
        ids.append(re.search(r"WARC-Record-ID: (\S+)", head)[1])
        at += len(head.encode()) + 4 + int(re.search(r"Content-Length: (\d+)", head)[1])
        assert data[at : at + 4] == b"\r\n\r\n"
        at += 4
    assert sorted(ids) == sorted(r.record_id for r in found.values())
    assert web_archive.derivatives(spark.createDataFrame([], SCHEMA)).count() == 0
