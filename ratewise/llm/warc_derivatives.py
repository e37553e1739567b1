"""Metadata and plain-text conversion records from archived web responses."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|title|article|section|nav|header|footer)\b[^>]*>")
_TAG = re.compile(r"<[^>]*>")
_CHARSET = re.compile(r"(?i)charset=[\"']?([\w-]+)")

_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
#: Window bits of zlib for each coding; servers send deflate with and without a header.
_WINDOWS = {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}
_UNSUPPORTED = {"br", "zstd", "compress", "x-compress", "dcb", "dcz"}


def unchunked(body: bytes) -> bytes:
    """The data of all chunks; from the first faulty chunk on, the bytes as they are."""
    data, at = [], 0
    while found := _CHUNK.match(body, at):
        start, size = found.end(), int(found[1], 16)
        if not size:
            return b"".join(data)
        if body[start + size:start + size + 2] not in (b"\r\n", b"\r", b""):
            break
        data.append(body[start:start + size])
        at = start + size + 2
    return b"".join(data) + body[at:]


def inflated(body: bytes, windows: list[int]) -> bytes:
    """The data up to the first fault, or ``body`` itself if it isn't compressed."""
    for bits in windows:
        data, stream = bytearray(), zlib.decompressobj(bits)
        try:
            for i in range(0, len(body), 4096):
                piece = body[i:i + 4096]
                while piece:
                    data += stream.decompress(piece)
                    piece = stream.unused_data
                    if stream.eof:
                        stream = zlib.decompressobj(bits)
        except zlib.error:
            # Without a header, other bytes can pass for compressed ones at first.
            if not data or bits < 0:
                continue
        return bytes(data)
    return body


def decoded_payload(payload: bytes, headers: list[list[str]]) -> tuple[bytes, str | None]:
    """The payload without its codings, or nothing and the name of the coding that is not supported."""
    codings = [c.strip().lower() for name in ("content-encoding", "transfer-encoding")
               for k, v in headers if k.lower() == name for c in v.split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            payload = unchunked(payload)
        elif coding in _WINDOWS:
            payload = inflated(payload, _WINDOWS[coding])
        elif coding in _UNSUPPORTED:
            try:
                payload.decode()  # Some archives keep the header of a payload they have decoded.
            except UnicodeDecodeError:
                return b"", coding
    return payload, None


def page_text(page: str) -> str:
    """The text a reader sees, a line per block."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(x.split()) for x in html.unescape(text).split("\n"))
    return "\n".join(x for x in lines if x)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _record(kind: str, source: dict, content_type: str, block: bytes) -> dict:
    # The id follows from the source, so a task that runs again makes the same record.
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {source['record_id']}")
    return {"source_id": source["record_id"], "warc_type": kind, "record_id": f"<urn:uuid:{name}>",
            "refers_to": source["record_id"], "target_uri": source["target_uri"],
            "date": source["date"], "content_type": content_type, "block_digest": digest(block),
            "content_length": len(block), "block": block.decode()}


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text) and ``content``, the HTTP
    message as bytes.  Both records name the response in ``refers_to``; the metadata holds its
    status line, headers, payload digest and the id of the conversion, which holds the text.

    Chunks, gzip and deflate are undone before the text is read, where the headers name them and
    the payload has them; digest and length are those of the payload as archived.  A payload in
    another compression (such as br or zstd) gives empty text, and the metadata names it under
    ``not_decoded``.

    Null or empty content gives empty text and no headers; bytes that don't decode are
    replaced.  Responses that repeat an id give records that repeat theirs.
    """
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for source in rows.to_dict("records"):
                head, _, payload = (source["content"] or b"").partition(b"\r\n\r\n")
                status, *fields = head.decode("latin-1").split("\r\n")
                headers = [[k.strip(), v.strip()] for k, _, v in (f.partition(":") for f in fields)]
                named = _CHARSET.search(" ".join(v for k, v in headers if k.lower() == "content-type"))
                body, not_decoded = decoded_payload(payload, headers)
                try:
                    page = body.decode(named[1] if named else "utf-8", "replace")
                except LookupError:
                    page = body.decode("utf-8", "replace")
                text = _record("conversion", source, "text/plain", page_text(page).encode("utf-8", "replace"))
                about = {"status": status, "headers": headers, "payload_digest": digest(payload),
                         "payload_length": len(payload), "conversion": text["record_id"]}
                if not_decoded:
                    about["not_decoded"] = not_decoded
                out += [_record("metadata", source, "application/json",
                                json.dumps(about, ensure_ascii=False, sort_keys=True).encode()), text]
            yield pd.DataFrame(out, columns=COLUMNS)

    return responses.select("record_id", "target_uri", "date", "content").mapInPandas(
        derive, ", ".join(f"{c} {'long' if c == 'content_length' else 'string'}" for c in COLUMNS))


COLUMNS = ["source_id", "warc_type", "record_id", "refers_to", "target_uri", "date",
           "content_type", "block_digest", "content_length", "block"]
