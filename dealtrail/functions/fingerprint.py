"""Deal fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealtrail.schema import KEY_FIELDS


def record_hash(*keys: Column | str) -> Column:
    """Lowercase MD5 hex of the UTF-8 text ``address-deal_date-price-parcel``.

    A NULL part counts as ``""``. The separator is not escaped, so ``('a-b', 'c', 'd', 'e')`` and
    ``('a', 'b', 'c', 'd-e')`` share a hash; this keeps hashes compatible with stored ones.
    """
    cols = keys or tuple(KEY_FIELDS)
    parts = [F.coalesce(F.col(k) if isinstance(k, str) else k, F.lit("")) for k in cols]
    return F.md5(F.concat_ws("-", *parts))
