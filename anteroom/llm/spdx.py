"""Reading the licences that an SPDX tag names, as in ``SPDX-License-Identifier: (MIT OR Apache-2.0) AND Zlib``."""

import re
from collections.abc import Iterator, Mapping

TAG = "SPDX-License-Identifier"

_IDENTIFIER = r"(?P<name>[a-z0-9]++(?:[-.:][a-z0-9]++)*+\+?)"
_FIRST_IDENTIFIER = re.compile(
    rf"[ \t]*+:[ \t(]*+{_IDENTIFIER}", re.ASCII | re.IGNORECASE
)
_NEXT_IDENTIFIER = re.compile(
    rf"[ \t)]++(?:AND|OR|(?P<exception>WITH))[ \t(]++{_IDENTIFIER}",
    re.ASCII | re.IGNORECASE,
)
_VERSION_SUFFIX = re.compile(r"(?:\+|-only|-or-later)$", re.IGNORECASE)
_NO_LICENSE = ("NONE", "NOASSERTION")


def parse_license_expression(
    text: str, start: int, end: int, canonical_names: Mapping[str, str]
) -> Iterator[tuple[str, int, int]]:
    """Yield the name and span of each license after the tag at ``text[start:end]``. The first span includes the tag.

    Exceptions after ``WITH`` are skipped, and the suffixes ``+``, ``-only`` and ``-or-later`` are stripped.
    ``canonical_names`` maps lowercase license names to their canonical case; unknown names keep their original case.
    """
    match = _FIRST_IDENTIFIER.match(text, end)
    while match:
        name = _VERSION_SUFFIX.sub("", match["name"])
        if not match.groupdict().get("exception") and name.upper() not in _NO_LICENSE:
            yield canonical_names.get(name.lower(), name), (
                start if match.re is _FIRST_IDENTIFIER else match.start("name")
            ), match.end()
        match = _NEXT_IDENTIFIER.match(text, match.end())
