"""Write web pages to reproducible WARC archives and read them back."""

from quartermill.llm.warc.reader import read_archive, resolve_revisits
from quartermill.llm.warc.writer import ArchiveLayout, read_manifest, write_archive

__all__ = [
    "ArchiveLayout",
    "read_archive",
    "read_manifest",
    "resolve_revisits",
    "write_archive",
]
