"""Read multi-member gzip files, with support for resuming at the next member after corruption."""

from __future__ import annotations

import io
import re
import zlib

MAGIC = re.compile(rb"\x1f\x8b\x08")

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 1 << 14


class GzipMemberReader(io.RawIOBase):
    """Stream that decompresses gzip members from ``start`` until one is corrupt or truncated.

    Attributes:
        damaged: if the stream ended early, the byte range from the start of the corrupt member to
            the start of the next, where a new reader can resume.
    """

    def __init__(self, content: memoryview, start: int):
        self.damaged: range | None = None
        self._content = content
        self._member = start
        self._at = start
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self.damaged is None and self._member < len(self._content):
            if data := self._inflate(len(buffer)):
                buffer[: len(data)] = data
                return len(data)
        return 0

    def _inflate(self, max_length: int) -> bytes:
        compressed = self._content[self._at : self._at + _READ_CHUNK_BYTES]
        inflater = self._inflater
        try:
            data = inflater.decompress(compressed, max_length)
        except zlib.error:
            compressed = data = b""
        if inflater.eof:
            self._member = self._at = (
                self._at + len(compressed) - len(inflater.unused_data)
            )
            self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        elif compressed or data:
            self._at += len(compressed) - len(inflater.unconsumed_tail)
        else:
            next_header = MAGIC.search(self._content, self._member + 1)
            end = next_header.start() if next_header else len(self._content)
            self.damaged = range(self._member, end)
        return data
