"""Column expressions used across the jobs."""

from dealtrail.functions.cells import STRIP_PATTERN, cell_at, strip_text, strip_all
from dealtrail.functions.fingerprint import record_hash

__all__ = ["STRIP_PATTERN", "cell_at", "strip_text", "strip_all", "record_hash"]
