"""Validation and integer conversion of IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_PREFIX_LENGTH = r"(?:3[0-2]|[0-2]?[0-9])"


def is_address(text: Column) -> Column:
    """Check whether ``text`` is a dotted-decimal IPv4 address."""
    return text.rlike(rf"\A{_ADDRESS}\z")


def is_cidr_block(text: Column) -> Column:
    """Check whether ``text`` is an IPv4 address with an optional ``/<prefix length>``."""
    return text.rlike(rf"\A{_ADDRESS}(?:/{_PREFIX_LENGTH})?\z")


def prefix_length(cidr: Column) -> Column:
    """Return the prefix length of a CIDR block, or 32 for a bare address."""
    return F.coalesce(F.get(F.split(cidr, "/"), 1).try_cast("int"), F.lit(ADDRESS_BITS))


def address_to_int(address: Column) -> Column:
    """Convert an IPv4 address to its 32-bit value, ignoring any CIDR suffix."""
    octets = F.split(address, "[./]").try_cast("array<short>")
    return sum(F.get(octets, i).cast("long") * 256 ** (3 - i) for i in range(4))


def network_prefix(address_int: Column, length: Column) -> Column:
    """Return the network prefix: the first ``length`` bits of an integer address."""
    return F.call_function("shiftright", address_int, ADDRESS_BITS - length)
