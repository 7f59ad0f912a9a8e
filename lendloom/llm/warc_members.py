"""Encode WARC records as gzip members (ISO 28500) and read them from a byte range."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65535


class DamagedArchiveError(OSError):
    """Raised when an archive contains an invalid or corrupt WARC record."""


@dataclass(frozen=True)
class WarcMember:
    """A WARC record with its byte range in the file. Header names are lowercase."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes


def head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header section, omitting headers whose value is None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into headers, keyed by lowercase name, and body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record and compress it as a standalone gzip member."""
    record = (
        head("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_FORMAT)


def read_members_in_range(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[WarcMember]:
    """Yield the records that begin in ``[start, stop)``, even if they extend past ``stop``.

    The gzip magic bytes can occur by chance, and a payload may itself be an archive that deflate
    stored uncompressed. A candidate offset is therefore accepted only if consecutive valid records
    from it span more than a stored block or reach the end of the file. The same check is applied to
    the first record of the next range, so corruption that would make the next reader skip records
    raises an error.
    """
    offset = (
        next(
            (
                pos
                for pos in _find_gzip_magic(file, start, stop)
                if _is_valid_member_chain(file, pos)
            ),
            stop,
        )
        if start
        else 0
    )
    if offset >= stop:
        return
    while offset < stop and (member := _read_member_at(file, offset)):
        yield member
        offset = member.stop
    if not _is_valid_member_chain(file, offset):
        raise DamagedArchiveError(
            f"No valid WARC record at or shortly after byte {offset}"
        )


def _find_gzip_magic(file: pa.NativeFile, start: int, stop: int) -> Iterator[int]:
    for offset in range(start, stop, _READ_BYTES):
        data = file.read_at(
            min(_READ_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1, offset
        )
        pos = -1
        while (pos := data.find(_GZIP_MAGIC, pos + 1)) >= 0:
            yield offset + pos


def _is_valid_member_chain(file: pa.NativeFile, start: int) -> bool:
    offset = start
    while offset < file.size() and offset - start <= _STORED_BLOCK_BYTES:
        if not (member := _read_member_at(file, offset)):
            return False
        offset = member.stop
    return True


def _read_member_at(file: pa.NativeFile, start: int) -> WarcMember | None:
    """Return the record at ``start``, or None if its checksum, version or length is invalid."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    record = bytearray()
    offset = start
    while not decompressor.eof:
        data = file.read_at(_READ_BYTES, offset)
        try:
            record += decompressor.decompress(data)
        except zlib.error:
            return None
        if not data or not _VERSION_PREFIX.startswith(record[: len(_VERSION_PREFIX)]):
            return None
        offset += len(data)
    headers, body = split_headers(bytes(record))
    length = headers.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        return None
    return WarcMember(
        start, offset - len(decompressor.unused_data), headers, body[: int(length)]
    )
