"""Read the sample archives using only the standard library, as a reference for the Spark jobs."""

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator

from tests.support import run_sql


def unpack_archives(folder: str) -> Iterator[tuple[dict, str, list[str], list[dict]]]:
    """Yield each row of ``flight_archives`` with its status, plus its header and records if the archive is valid."""
    for archive in run_sql("FROM flight_archives", folder).to_pylist():
        yield archive, *_unpack(archive["content"])


def _unpack(content: bytes) -> tuple[str, list[str], list[dict]]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
            members = {name: zip_file.read(name) for name in zip_file.namelist()}
    except (zipfile.BadZipFile, zlib.error):
        return "bad_archive", [], []
    csv_texts = [
        data.decode() for name, data in members.items() if name.endswith(".csv")
    ]
    if len(csv_texts) != 1:
        return "no_csv", [], []
    header, *rows = csv.reader(io.StringIO(csv_texts[0], newline=""))
    if any(len(row) != len(header) for row in rows):
        return "bad_csv", [], []
    return "converted", header, [dict(zip(header, row)) for row in rows]
