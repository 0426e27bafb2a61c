"""Labels extracted from device strings (``Player/version (system; unit)``) and network addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    substring_index,
    when,
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:[.]{_OCTET}){{3}}\z"


def player_version(device: Column | str) -> Column:
    """Extract the player version: the device string up to its first space."""
    return substring_index(device, " ", 1)


def player_version_or_unknown(device: Column | str) -> Column:
    """Extract the player version, defaulting to 'unknown' if it is null or empty."""
    version = player_version(device)
    return when(version != "", version).otherwise("unknown")


def operating_system(device: Column | str) -> Column:
    """Extract the operating system from the device string, or '' if there is none."""
    return regexp_extract(device, "[(]([^;)]*)", 1)


def network_prefix(address: Column | str) -> Column:
    """Return an IPv4 or IPv6 address up to its last '.' or ':', or the whole string if it has neither."""
    return regexp_replace(address, r"[.:][^.:]*+\z", "")


def ipv4_subnet(address: Column | str) -> Column:
    """Return the /24 subnet of a canonical IPv4 address, or null for any other string."""
    subnet = concat(substring_index(address, ".", 3), lit(".0/24"))
    return when(rlike(address, lit(_IPV4)), subnet)
