"""Device MAC address masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader groups that see MAC addresses unmasked.
PRIVILEGED_GROUPS = ("data_engineers", "admins")
# Suffix that replaces the device-specific half of a masked MAC.
MASK_SUFFIX = ":XX:XX:XX"


def mask_mac(mac: Column | str) -> Column:
    """Keep the vendor prefix (first 8 characters) and hide the rest; NULL stays NULL."""
    c = F.col(mac) if isinstance(mac, str) else mac
    return F.concat(F.substring(c, 1, 8), F.lit(MASK_SUFFIX))


def is_privileged(reader_groups) -> bool:
    """Whether a reader with these groups sees raw MAC addresses."""
    return any(g in PRIVILEGED_GROUPS for g in (reader_groups or ()))
