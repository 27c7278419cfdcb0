"""License notice templates, built from the names and boilerplate of each license family."""

from __future__ import annotations

# Common phrases that precede a license name.
LEAD_INS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "under the terms of",
    "this work is licensed under",
    "governed by",
    "SPDX-License-Identifier:",
    "License:",
)

# Full names and SPDX identifiers, by family.
_LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "Apache": ("the Apache License", "the Apache License, Version 2.0", "Apache-2.0"),
    "BSD": ("the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike",
    ),
    "GPL": ("the GNU General Public License", "the GNU GPL", "GPL-2.0", "GPL-3.0"),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "the Unlicense"),
}

# Boilerplate sentences from standard license texts and headers, by family.
_LICENSE_SENTENCES = {
    "Apache": (
        "you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "GPL": ("You should have received a copy of the GNU General Public License",),
    "LGPL": (
        "You should have received a copy of the GNU Lesser General Public License",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all",
    ),
    "MPL": ("If a copy of the MPL was not distributed with this file",),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ),
}


def standard_templates() -> dict[str, list[str]]:
    """Return templates by family: all lead-in and name combinations, plus boilerplate sentences."""
    return {
        family: [
            *(
                f"{lead_in} {name}"
                for name in _LICENSE_NAMES.get(family, ())
                for lead_in in LEAD_INS
            ),
            *_LICENSE_SENTENCES.get(family, ()),
        ]
        for family in sorted({*_LICENSE_NAMES, *_LICENSE_SENTENCES})
    }
