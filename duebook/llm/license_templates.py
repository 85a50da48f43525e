"""Templates for the standard notices of well-known licenses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and its label. `mark` lists keywords that distinguish similar notices."""

    label: str
    mark: str
    text: str


# Optional Creative Commons conditions, their valid combinations, and the license versions.
_CC_CONDITIONS = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
_CC_COMBINATIONS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.0": "Generic"}


def _normalize_name(name: str) -> str:
    return " ".join(re.findall(r"\w+", name.lower()))


def _generate_cc_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield (label, identifier, title) for each Creative Commons license."""
    for conditions, (version, scope) in product(_CC_COMBINATIONS, _CC_VERSIONS.items()):
        family = "-".join(("cc", "by", *conditions))
        title = "-".join(
            ("Attribution", *(_CC_CONDITIONS[condition] for condition in conditions))
        )
        title = (
            title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
        )
        identifier = f"{family}-{version}"
        yield (
            family if conditions else identifier
        ), identifier, f"{title} {version} {scope}"


# Each license's label, required keywords, and name as used in short "Licensed under" notices.
_LICENSE_NAMES = (
    ("mit", "mit", "the MIT License"),
    ("isc", "isc", "the ISC License"),
    ("bsd-2-clause", "bsd 2", "the BSD 2-Clause License"),
    ("bsd-3-clause", "bsd 3", "the BSD 3-Clause License"),
    ("apache-2.0", "apache 2", "the Apache License, Version 2.0"),
    ("mpl-2.0", "mozilla 2", "the Mozilla Public License 2.0"),
    ("mpl-2.0", "mozilla 2", "the Mozilla Public License, Version 2.0"),
    ("mpl-1.1", "mozilla 1", "the Mozilla Public License 1.1"),
    ("mpl-1.1", "mozilla 1", "the Mozilla Public License, Version 1.1"),
    ("gpl-2.0", "general 2", "the GNU General Public License, version 2"),
    ("gpl-3.0", "general 3", "the GNU General Public License, version 3"),
    ("lgpl", "lesser", "the GNU Lesser General Public License"),
    ("agpl", "affero", "the GNU Affero General Public License"),
    ("cc0", "cc0", "CC0 1.0"),
    *(
        (label, _normalize_name(identifier), identifier)
        for label, identifier, _ in _generate_cc_licenses()
    ),
    *(
        (
            label,
            _normalize_name(title.rpartition(" ")[0]),
            f"a Creative Commons {title} License",
        )
        for label, _, title in _generate_cc_licenses()
    ),
)

# Maps SPDX license identifiers to labels.
_LICENSE_IDENTIFIERS = {
    **{
        label: label
        for label, *_ in _LICENSE_NAMES
        if not label.startswith(("cc", "lgpl", "agpl"))
    },
    **{identifier: label for label, identifier, _ in _generate_cc_licenses()},
    "lgpl-2.1": "lgpl",
    "lgpl-3.0": "lgpl",
    "agpl-3.0": "agpl",
    "cc0-1.0": "cc0",
    "unlicense": "unlicense",
}

# Opening paragraphs of the standard headers recommended by each license's publisher.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {} Public License as published by the Free Software Foundation, either version {} of"
    " the License, or (at your option) any later version."
)
_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_THIRD_CLAUSE = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_MIT_NOTICE = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so, subject to the following conditions:"
)
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    " except in compliance with the License. You may obtain a copy of the License at"
)
_MOZILLA_NOTICE = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy"
    " of the MPL was not distributed with this file, You can obtain one at"
)
_ISC_NOTICE = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted, provided that the above copyright notice and this permission"
    " notice appear in all copies."
)
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

TEMPLATES = (
    *(
        LicenseTemplate(label, keywords, f"{verb} under {name}")
        for label, keywords, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
    *(
        LicenseTemplate(
            label, _normalize_name(identifier), f"SPDX-License-Identifier: {identifier}"
        )
        for identifier, label in _LICENSE_IDENTIFIERS.items()
    ),
    LicenseTemplate("gpl-2.0", "2", _GNU_NOTICE.format("General", 2)),
    LicenseTemplate("gpl-3.0", "3", _GNU_NOTICE.format("General", 3)),
    LicenseTemplate("lgpl", "lesser", _GNU_NOTICE.format("Lesser General", 3)),
    LicenseTemplate("agpl", "affero", _GNU_NOTICE.format("Affero General", 3)),
    LicenseTemplate("bsd-2-clause", "binary", _BSD_NOTICE),
    LicenseTemplate("bsd-3-clause", "endorse", _BSD_NOTICE + _BSD_THIRD_CLAUSE),
    LicenseTemplate("mit", "sublicense", _MIT_NOTICE),
    LicenseTemplate("apache-2.0", "apache 2", _APACHE_NOTICE),
    LicenseTemplate("mpl-2.0", "mozilla 2", _MOZILLA_NOTICE),
    LicenseTemplate("isc", "fee", _ISC_NOTICE),
    LicenseTemplate("unlicense", "unencumbered", _UNLICENSE_NOTICE),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved."),
)

# Words that introduce an extra condition or name a different license. A match is rejected if it
# continues with one of these where its template has a different word.
RESTRICTION_WORDS = (
    "nc nd sa no non not noncommercial noderivatives noderivs share sharealike"
    " lesser library affero"
).split()

# Maps phrases that identify a license family anywhere in a text to the family's label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
