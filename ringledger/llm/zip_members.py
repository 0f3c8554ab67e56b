"""Places of the stored members of a ZIP archive, ZIP64 included.

Only the end of the file and the central directory are read, so a member's
bytes can be fetched from a range of the archive without extracting it.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A stored member: where its local header starts, and its size."""

    name: str
    header_at: int
    size: int


def _read(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    data = file.read(size)
    if len(data) != size:
        raise ValueError("the archive ends too early")
    return data


def _directory(file: BinaryIO, file_size: int) -> bytes:
    """The central directory, found from the record at the end of the file."""
    tail_at = max(0, file_size - 22 - FULL16)
    tail = _read(file, tail_at, file_size - tail_at)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP archive")
    size, start = struct.unpack_from("<II", tail, at + 12)
    count = struct.unpack_from("<H", tail, at + 10)[0]
    if FULL32 in (size, start) or count == FULL16:
        locator = _read(file, tail_at + at - 20, 20)
        if locator[:4] != LOCATOR64:
            raise ValueError("the ZIP64 locator is missing")
        record = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        if record[:4] != END64:
            raise ValueError("the ZIP64 end record is missing")
        size, start = struct.unpack_from("<QQ", record, 40)
    return _read(file, start, size)


def stored_members(file: BinaryIO, file_size: int) -> list[Member]:
    """All members held without compression, in directory order."""
    directory, at, members = _directory(file, file_size), 0, []
    while at < len(directory):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("the central directory is damaged")
        method, = struct.unpack_from("<H", directory, at + 10)
        size, full_size, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", directory, at + 20)
        header_at, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_len].decode("utf-8")
        extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full_size = next(wide) if full_size == FULL32 else full_size
                size = next(wide) if size == FULL32 else size
                header_at = next(wide) if header_at == FULL32 else header_at
            extra = extra[4 + length:]
        if method == 0:
            members.append(Member(name, header_at, size))
        at += 46 + name_len + extra_len + note_len
    return members


def data_start(file: BinaryIO, member: Member) -> int:
    """Offset of a member's first byte, past its local header."""
    header = _read(file, member.header_at, 30)
    if header[:4] != LOCAL:
        raise ValueError(f"{member.name} has no local header")
    return member.header_at + 30 + sum(struct.unpack_from("<HH", header, 26))
