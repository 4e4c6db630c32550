"""Reference data for the licence scanner: licence families, their names and their standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence's names and excerpts from its published text or recommended notice.

    ``short_names`` are ambiguous aliases that also have other meanings. ``terms`` holds excerpts found only in the
    full licence text, and ``cites`` lists the families which that text mentions or quotes without granting them.
    """

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()
    short_names: tuple[str, ...] = ()
    terms: tuple[str, ...] = ()
    cites: tuple[str, ...] = ()


def _make_gnu_family(
    name: str, acronym: str, *terms: str, former_names: tuple[str, ...] = ()
) -> LicenceFamily:
    notices = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        "as published by the Free Software Foundation",
        f"You should have received a copy of the GNU {name} along with this program.",
        f"See the GNU {name} for more details.",
    )
    names = (
        f"GNU {name}",
        name,
        f"GNU {acronym}",
        f"{acronym}-3.0",
        f"{acronym}v3",
        *former_names,
    )
    return LicenceFamily(names, notices, (acronym,), terms, ("GPL", "LGPL", "AGPL"))


def _make_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    templates = (
        "CC BY{0}",
        "Creative Commons Attribution{1}",
        "Creative Commons BY{0}",
    )
    return LicenceFamily(
        tuple(
            template.format(*variant) for variant in variants for template in templates
        )
    )


RIGHTS_RESERVED_NOTICE = "All rights reserved."
FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
        short_names=("MIT", "Expat"),
    ),
    "Apache": LicenceFamily(
        ("Apache License", "Apache Software License", "Apache-2.0 License"),
        (
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
        ),
        short_names=("Apache",),
        terms=(
            "License shall mean the terms and conditions for use, reproduction, and distribution as defined by",
        ),
    ),
    "BSD": LicenceFamily(
        (
            "BSD License",
            "New BSD License",
            "BSD-3-Clause",
            "3-clause BSD",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
        short_names=("BSD",),
    ),
    "ISC": LicenceFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
        short_names=("ISC",),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
        short_names=("MPL",),
        terms=(
            "Contributor means each individual or legal entity that creates, contributes to the creation of",
        ),
        cites=("GPL", "LGPL", "AGPL"),
    ),
    "GPL": _make_gnu_family(
        "General Public License",
        "GPL",
        "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change",
    ),
    "LGPL": _make_gnu_family(
        "Lesser General Public License",
        "LGPL",
        "License, applies to some specially designated software",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3",
        former_names=(
            "GNU Library General Public License",
            "Library General Public License",
        ),
    ),
    "AGPL": _make_gnu_family(
        "Affero General Public License",
        "AGPL",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
    ),
    "CC-BY": _make_creative_commons_family(("", "")),
    "CC-BY-SA": _make_creative_commons_family(
        ("-SA", "-ShareAlike"), ("-SA", " Share Alike")
    ),
    "CC-BY-ND": _make_creative_commons_family(
        ("-ND", "-NoDerivatives"), ("-ND", "-NoDerivs")
    ),
    "CC-BY-NC": _make_creative_commons_family(
        ("-NC", "-NonCommercial"),
        ("-NC", " Non-Commercial"),
        ("-NC-SA", "-NonCommercial-ShareAlike"),
        ("-NC-ND", "-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        (
            "CC0 1.0",
            "CC0",
            "Creative Commons Zero",
            "CC0 Public Domain Dedication",
            "Unlicense",
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work.",
            "This work is dedicated to the public domain.",
            "This work is hereby placed in the public domain.",
        ),
        terms=(
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            RIGHTS_RESERVED_NOTICE,
            "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
            "without the prior written permission of the publisher",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}
