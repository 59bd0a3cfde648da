"""Common license notice phrases, keyed by SPDX identifier."""

from collections.abc import Mapping

# Creative Commons license elements, mapped from abbreviation to full name.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# GNU licenses as (identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)


def _creative_commons_notices(elements: str) -> tuple[str, ...]:
    name = "-".join(_CC_ELEMENTS[element] for element in elements.split("-"))
    return (
        f"Licensed under CC {elements} 4.0",
        f"licensed under a Creative Commons {name} 4.0 International License",
        f"creativecommons.org/licenses/{elements.lower()}/4.0",
    )


def _gnu_notices(name: str, version: str) -> tuple[str, ...]:
    return (
        f"licensed under the {name}, version {version}",
        f"under the terms of the {name} as published by the Free Software Foundation, either version {version} of "
        "the License",
    )


LICENSE_NOTICES: Mapping[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    **{
        f"CC-{elements}-4.0": _creative_commons_notices(elements)
        for elements in _CC_LICENSES
    },
    **{
        identifier: _gnu_notices(name, version)
        for identifier, name, version in _GNU_LICENSES
    },
}
