"""Expressions about user names: anonymous addresses and their blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_H = r"[0-9A-Fa-f]{1,4}"
# IPv6 literal: eight groups, or fewer around one `::`.
IPV6 = (
    rf"^(({_H}:){{7}}{_H}"
    rf"|({_H}:){{1,7}}:"
    rf"|({_H}:){{1,6}}:{_H}"
    rf"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}"
    rf"|:(:{_H}){{1,7}}"
    rf"|::)\z"
)
_EMBEDDED = rf"^([0-9A-Fa-f:]*:){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def _in_groups(user: Column) -> Column:
    """An IPv6 literal that ends in an IPv4 address, with that as two groups."""
    octet = [F.regexp_extract(user, _EMBEDDED, i).try_cast("int") for i in range(2, 6)]
    groups = F.concat(F.regexp_extract(user, _EMBEDDED, 1), F.hex(octet[0] * 256 + octet[1]), F.lit(":"), F.hex(octet[2] * 256 + octet[3]))
    return F.when(user.rlike(_EMBEDDED), groups).otherwise(user)


def is_ipv4(user: Column) -> Column:
    return F.coalesce(user.rlike(IPV4), F.lit(False))


def is_ipv6(user: Column) -> Column:
    return F.coalesce(_in_groups(user).rlike(IPV6), F.lit(False))


def is_anonymous(user: Column) -> Column:
    """True when the user is an IPv4 or IPv6 address literal."""
    return is_ipv4(user) | is_ipv6(user)


def _ipv6_groups(user: Column) -> Column:
    """The eight 16-bit groups of an IPv6 literal as integers, `::` expanded."""
    user = _in_groups(user)
    parts = F.split(user, "::", 2)
    head = F.when(F.size(parts) > 1, parts[0]).otherwise(user)
    tail = F.when(F.size(parts) > 1, parts[1]).otherwise(F.lit(""))
    head_groups = F.when(head == "", F.array().cast("array<string>")).otherwise(F.split(head, ":"))
    tail_groups = F.when(tail == "", F.array().cast("array<string>")).otherwise(F.split(tail, ":"))
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(head_groups) - F.size(tail_groups))
    groups = F.when(F.size(parts) > 1, F.concat(head_groups, zeros, tail_groups)).otherwise(head_groups)
    return F.transform(groups, lambda g: F.conv(g, 16, 10).cast("int"))


def canonical_address(user: Column) -> Column:
    """Canonical text of an address: IPv4 without leading zeros, IPv6 as
    eight lower-case groups without leading zeros."""
    v4 = F.array_join(F.transform(F.split(user, r"\."), lambda o: o.cast("int").cast("string")), ".")
    v6 = F.array_join(F.transform(_ipv6_groups(user), lambda g: F.lower(F.conv(g.cast("string"), 10, 16))), ":")
    return F.when(is_ipv4(user), v4).when(is_ipv6(user), v6)


def address_block(user: Column) -> Column:
    """The /24 block of an IPv4 address or the /48 block of an IPv6 address."""
    octets = F.split(user, r"\.")
    v4 = F.concat_ws(".", *[octets[i].cast("int").cast("string") for i in range(3)], F.lit("0/24"))
    g = _ipv6_groups(user)
    v6 = F.concat(
        F.concat_ws(":", *[F.lower(F.conv(g[i].cast("string"), 10, 16)) for i in range(3)]), F.lit("::/48")
    )
    return F.when(is_ipv4(user), v4).when(is_ipv6(user), v6)


def address_family(user: Column) -> Column:
    return F.when(is_ipv4(user), F.lit("ipv4")).when(is_ipv6(user), F.lit("ipv6"))
