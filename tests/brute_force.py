"""Pure-Python reference implementation for reading delivered zip archives."""

import io
import math
import re
import zipfile
import zlib

from tests.support import run_sql


def _walk_archive(content, path_parts=()):
    """Recursively yield each member's path, base name, kind and bytes (None if corrupt)."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        yield "!".join(path_parts), None, "unreadable", content
        return
    for name in set(archive.namelist()):
        try:
            data = archive.read(name)
        except (zipfile.BadZipFile, zlib.error):
            data = None
        basename = name.split("/")[-1]
        if name.endswith(".zip"):
            yield from _walk_archive(data, (*path_parts, name))
        elif basename:
            match = re.fullmatch(r"(train|test)_.*\.txt", basename)
            yield "!".join((*path_parts, name)), basename, (
                match[1] if match else "other"
            ), data


def iter_archive_members(data_dir, table):
    for archive in run_sql(f"FROM {table}", data_dir).to_pylist():
        for member in _walk_archive(archive["zip_bytes"]):
            yield archive, *member


def parsed_line(line: bytes):
    fields = re.findall(rb"[^ \t\r]+", line)
    patterns = [rb"\d{1,18}"] * 2 + [rb"NaN|[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"] * 24
    if len(fields) != 26 or not all(map(re.fullmatch, patterns, fields)):
        return None
    if any(math.isinf(float(field)) for field in fields):
        return None
    return [
        *map(int, fields[:2]),
        *(None if f == b"NaN" else float(f) for f in fields[2:]),
    ]
