"""Metadata and plain-text records derived from the response records of a web archive."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a reader of a page doesn't see.
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|head|template|noscript)\b.*?</\1\s*>", re.S | re.I)
BREAK = re.compile(r"<(?:br|/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre))\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", re.I)

SCHEMA = (
    "record_id string, type string, refers_to string, target_uri string, date string, content_type string, source_headers string, "
    "source_digest string, block_digest string, content_length long, content string, record string"
)


def plain_text(page: str) -> str:
    """The visible text of a page, one line for each block, with single spaces."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode("utf-8", "surrogatepass")).digest()).decode()


def _one_line(text: str) -> str:
    return " ".join(text.split())


def _record(kind: str, source: dict, content_type: str, content: str) -> tuple:
    """One derived record, also as it stands in a WARC file (without the closing blank lines)."""
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']} {source['digest']}')}>"
    block, length = digest(content), len(content.encode("utf-8", "surrogatepass"))
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source["record_id"]), ("WARC-Target-URI", source["target_uri"]),
        ("WARC-Date", source["date"]), ("WARC-Block-Digest", block), ("Content-Type", content_type), ("Content-Length", length),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return (
        own, kind, source["record_id"], source["target_uri"], source["date"], content_type, source["head"], source["digest"], block, length,
        content, f"WARC/1.1\r\n{head}\r\n{content}",
    )


def derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of response records, in columns and as WARC text.

    ``responses`` has record_id, target_uri, date, payload_digest and content: the HTTP
    response with its status line and headers.  Each gives a metadata record, which keeps
    the source's status line, headers and digest and adds title and links.  One whose
    content type is HTML or plain text (or missing) also gives a conversion record with
    the plain text.  Both refer to the response's id.  Where the source names no digest,
    it is computed from the payload.  A response without content gives a metadata record
    alone; repeated responses give repeated records with equal ids.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                out = []
                for source in rows.iloc[at : at + 500].astype(object).to_dict("records"):
                    source = {k: None if v is None or v != v else v for k, v in source.items()}
                    head, _, body = (source["content"] or "").partition("\r\n\r\n")
                    kind = re.search(r"(?im)^content-type:\s*([^;\s]+)", head)
                    kind = kind[1].lower() if kind else "text/html" if body else ""
                    source |= {"head": head, "digest": source["payload_digest"] or digest(body)}
                    is_page = kind in ("text/html", "application/xhtml+xml")
                    title = TITLE.search(body) if is_page else None
                    lines = [f"source-digest: {source['digest']}", *(f"source-header: {x}" for x in head.split("\r\n") if x)]
                    lines += [f"title: {_one_line(html.unescape(title[1]))}"] if title else []
                    lines += [f"outlink: {_one_line(html.unescape(x))}" for x in LINK.findall(body)] if is_page else []
                    out.append(_record("metadata", source, "application/warc-fields", "".join(f"{x}\r\n" for x in lines)))
                    if is_page or kind == "text/plain":
                        out.append(_record("conversion", source, "text/plain; charset=utf-8", plain_text(body) if is_page else body))
                yield pd.DataFrame(out, columns=[x.split()[0] for x in SCHEMA.split(", ")])

    return responses.select("record_id", "target_uri", F.col("date").cast("string"), "payload_digest", "content").mapInPandas(run, SCHEMA)


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
