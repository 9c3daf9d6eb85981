"""Default text templates for the license scan."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. Matching ignores case, punctuation and line breaks."""

    license: str
    text: str


# Words that identify a license or change the meaning of its terms. A text that differs from a template in one of these
# words, or in a number, does not match that template's license.
DECISIVE_WORDS = frozenset("""
    affero agpl apache attribution bsd by cc commercial gnu gpl isc later lesser lgpl mit mozilla mpl nc nd no
    noderivatives non noncommercial not only reserved sa sharealike unlicense without
    """.split())

# Creative Commons license elements and variants, and the GNU licenses with their versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_GNU_FAMILY = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Short notices and grant clauses from the published license texts, keyed by SPDX identifier.
_LICENSE_TEXTS = {
    "Apache-2.0": (
        "under the Apache License, Version 2.0",
        "under the Apache 2.0 License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "BSD-2-Clause": ("under the BSD 2-Clause License",),
    "BSD-3-Clause": (
        "under the BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "CC0-1.0": ("under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": (
        "under the Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    **{
        spdx_id: (
            f"under the GNU {variant} Public License, version {version}",
            f"you can redistribute it and/or modify it under the terms of the GNU {variant} Public License as published "
            f"by the Free Software Foundation, either version {version} of the License",
        )
        for spdx_id, variant, version in _GNU_FAMILY
    },
    **{
        f"CC-{variant}-4.0": (
            f"under CC {variant} 4.0",
            f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, variant.split('-')))} 4.0 International",
        )
        for variant in _CC_VARIANTS
    },
}

TEMPLATES = tuple(
    Template(spdx_id, text)
    for spdx_id, texts in _LICENSE_TEXTS.items()
    for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
)
