"""Sources and sinks: occurrence Parquet scans and tab-separated line files."""

from cladewise.sources.occurrences import read_occurrences, s3_path, s3_public_bucket_conf
from cladewise.sources.text import read_lines, reject_separators, write_lines

__all__ = [
    "read_lines",
    "read_occurrences",
    "reject_separators",
    "s3_path",
    "s3_public_bucket_conf",
    "write_lines",
]
