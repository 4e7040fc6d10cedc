"""Licence names, notices and sentence templates for classifier training and template matching."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The common names of a licence family and distinctive excerpts from its notices."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _make_gnu_family(title: str, acronym: str) -> LicenseFamily:
    return LicenseFamily(
        (f"GNU {title}", f"GNU {acronym}", acronym, f"{acronym}v2", f"{acronym}v3"),
        (
            f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU {title} as published by the Free Software Foundation""",
            f"You should have received a copy of the GNU {title} along with this program",
        ),
    )


def _make_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    names = [(f"CC {code}", f"Creative Commons {title}") for code, title in variants]
    urls = [f"creativecommons.org/licenses/{code.lower()}" for code, _ in variants]
    return LicenseFamily(sum(names, ()), tuple(urls))


LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT", "Expat License"),
        (
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this
            software and associated documentation files""",
            """The above copyright notice and this permission notice shall be included in all copies
            or substantial portions of the Software""",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache 2.0", "Apache Software License"),
        (
            """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
            file except in compliance with the License""",
            """Licensed to the Apache Software Foundation (ASF) under one or more contributor
            license agreements""",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        (
            """Redistribution and use in source and binary forms, with or without modification, are
            permitted provided that the following conditions are met""",
            """Redistributions of source code must retain the above copyright notice, this list of
            conditions and the following disclaimer""",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "ISC"),
        (
            """Permission to use, copy, modify, and/or distribute this software for any purpose with
            or without fee is hereby granted""",
        ),
    ),
    "GPL": _make_gnu_family("General Public License", "GPL"),
    "LGPL": _make_gnu_family("Lesser General Public License", "LGPL"),
    "AGPL": _make_gnu_family("Affero General Public License", "AGPL"),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "CC-BY": _make_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _make_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _make_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _make_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work is in the public domain",
            "dedicated to the public domain",
        ),
    ),
    "all-rights-reserved": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
        ),
    ),
}

# Licences outside the known families, used to train the classifier to recognise unknown licences.
OTHER_LICENSES = (
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "Open Database License",
    "European Union Public Licence",
    "Business Source License",
    "Server Side Public License",
    "Open Font License",
    "GNU Free Documentation License",
    "Open Government Licence",
    "zlib",
    "CDDL",
)

VERSION_SUFFIXES = (
    "",
    "",
    " 1.0",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", version 2",
    ", version 3",
)

# Positive examples: sentences that grant a licence.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {} License.",
    "This project is licensed under the terms of the {}.",
    "Released under the {}.",
    "The code is released under {}; see the LICENSE file for details.",
    "Distributed under the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Published under a {} licence.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Hard negatives: sentences that use the same vocabulary but do not grant a licence.
MENTION_TEMPLATES = (
    "The {} is popular among developers.",
    "We compared the {} with other agreements.",
    "What does the {} mean for a company?",
    "A talk on the history of the {} was given at the conference.",
    "She studied at MIT and wrote software for the public.",
    "The Apache helicopter was released from service.",
    "You need a license to drive, and a copy of it in the car.",
    "The restaurant is licensed to sell wine under the law.",
    "He was released under the terms of an agreement.",
    "All seats are reserved, and all members have the same rights.",
    "The general public was not given permission to enter.",
    "The server runs BSD and Apache, version 2.",
)
