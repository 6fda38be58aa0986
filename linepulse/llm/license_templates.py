"""Text templates for common licenses: short mentions and the standard notices published by license stewards."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One of possibly many texts that identify a license. `license` is the SPDX identifier, if one exists."""

    license: str
    category: str
    text: str


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

_LICENSE_TEXTS = {
    ("MIT", "permissive"): (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "permissive"): ("BSD 2-Clause License", _BSD_CLAUSES),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause License",
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    ("ISC", "permissive"): (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    ("CC0-1.0", "public domain"): ("CC0 1.0 Universal",),
    ("Unlicense", "public domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "proprietary"): ("All rights reserved.",),
}

# The name and major version of each GNU license.
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_LICENSE_TEXTS |= {
    (identifier, "copyleft"): (
        f"{name}, version {version}",
        f"{name} as published by the Free Software Foundation, either version {version}",
    )
    for identifier, (name, version) in _GNU.items()
}

# The title and category of each Creative Commons license.
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}
_LICENSE_TEXTS |= {
    (f"CC-{code}-4.0", category): (f"CC {code} 4.0", f"Creative Commons {title} 4.0")
    for code, (title, category) in _CREATIVE_COMMONS.items()
}

TEMPLATES = tuple(
    LicenseTemplate(identifier, category, text)
    for (identifier, category), texts in _LICENSE_TEXTS.items()
    for text in (*texts, f"License-Identifier: {identifier}")
)
