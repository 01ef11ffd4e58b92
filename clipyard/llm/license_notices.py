"""Default notice templates for licence scanning."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Notice(NamedTuple):
    """The standard ``wording`` of a licence notice, with its required phrases in brackets."""

    label: str
    wording: str


# Notices in which only the licence name is required.
BASE_NOTICES = (
    Notice("mit", "released [under the MIT License]"),
    Notice("apache-2", "Licensed under the [Apache License, Version 2].0"),
    Notice("cc-by-nc", "licensed under [CC BY-NC] 4.0"),
)

# Labels for common licences, keyed by SPDX identifier prefix.
_SPDX_LABELS = {
    "0BSD": "bsd",
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "BSD": "bsd",
    "BSL-1.0": "boost-1",
    "EPL-2.0": "epl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}
# Labels for GNU licences, keyed by abbreviation and version.
_GNU_LABELS = {
    ("AGPL", 3): "agpl-3",
    ("GPL", 2): "gpl-2",
    ("GPL", 3): "gpl-3",
    ("LGPL", 2): "lgpl",
    ("LGPL", 3): "lgpl",
}
# Creative Commons conditions beyond attribution, mapped from abbreviation to full name.
_CC_CONDITIONS = {
    "NC": "NonCommercial",
    "NC-ND": "NonCommercial-NoDerivatives",
    "NC-SA": "NonCommercial-ShareAlike",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _generate_short_notices() -> Iterator[Notice]:
    for identifier, label in _SPDX_LABELS.items():
        yield Notice(label, f"[SPDX-License-Identifier: {identifier}]")
    for (name, version), label in _GNU_LABELS.items():
        yield Notice(label, f"licensed under the [{name}v{version}]")
        yield Notice(label, f"licensed under the [{name} v{version}]")


def _generate_cc_notices() -> Iterator[Notice]:
    """Generate the Creative Commons notices.

    Plain CC BY requires a version because its name is a prefix of the other licence names.
    """
    for version in _CC_VERSIONS:
        yield Notice("cc-by", f"licensed under [CC BY {version}]")
        yield Notice(
            "cc-by", f"licensed under a [Creative Commons Attribution {version}]"
        )
    for abbreviation, full_name in _CC_CONDITIONS.items():
        label = f"cc-by-{abbreviation.lower()}"
        yield Notice(label, f"licensed under [CC BY-{abbreviation}] 4.0")
        yield Notice(
            label, f"licensed under a [Creative Commons Attribution-{full_name}] 4.0"
        )
        if (legacy_name := full_name.replace("NoDerivatives", "NoDerivs")) != full_name:
            yield Notice(
                label,
                f"licensed under a [Creative Commons Attribution-{legacy_name}] 3.0",
            )


# Short-form notices and the opening sentences of common licences. If one licence name is a prefix
# of another, the longer one gets both labels, so ``cc-by-nc`` covers every non-commercial variant.
NOTICES = (
    *BASE_NOTICES,
    *_generate_short_notices(),
    *(notice for notice in _generate_cc_notices() if notice not in BASE_NOTICES),
    Notice("agpl-3", "under the [GNU Affero General Public License], [version 3]"),
    Notice(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License] as published by the [Free "
        "Software Foundation], either [version 3] of the License",
    ),
    Notice("all-rights-reserved", "[All rights reserved]"),
    Notice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Notice("cc0", "[CC0 1.0] Universal"),
    Notice("gpl-2", "licensed under the [GNU General Public License], [version 2]"),
    Notice(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the [Free Software "
        "Foundation]; either [version 2] of the License",
    ),
    Notice("gpl-3", "licensed under the [GNU General Public License], [version 3]"),
    Notice(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the [Free Software "
        "Foundation], either [version 3] of the License",
    ),
    Notice(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Notice("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Notice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and [associated documentation files]",
    ),
    Notice("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Notice(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
