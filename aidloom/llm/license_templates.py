"""Text templates for license detection."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Evidence types, from weakest to strongest: a mention by name, an SPDX tag, a notice that applies the license, and the
# license text itself.
MENTION, TAG, NOTICE, TEXT = EVIDENCE = ("mention", "tag", "notice", "text")


class LicenseTemplate(NamedTuple):
    """A ``text`` that identifies a license. Its ``required`` words distinguish similar licenses and allow no edits.

    A template without a ``license`` is never reported. It only suppresses the shorter matches it contains.
    """

    license: str | None
    text: str
    evidence: str = NOTICE
    required: str = ""


_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# Opening sentences or grant clauses from public license texts and their recommended notices, by SPDX identifier.
_PASSAGE_TEMPLATES = [
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
        TEXT,
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        TEXT,
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS, TEXT),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE}", TEXT, "endorse or promote"
    ),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0, January 2004", TEXT),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        required="Apache License, Version 2.0",
    ),
    LicenseTemplate(
        "MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions", TEXT
    ),
    LicenseTemplate(
        "MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions", TEXT
    ),
    LicenseTemplate("MPL-1.1", "are subject to the Mozilla Public License Version 1.1"),
    LicenseTemplate(
        "MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    LicenseTemplate(
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
        TEXT,
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        TEXT,
    ),
    LicenseTemplate("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", TEXT),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

# Known false positives: passages where one license's text refers to other terms without applying them.
_IGNORED_PASSAGES = [
    '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public '
    "License, Version 2.1, the GNU Affero General Public License, Version 3.0",
    "refer to the ordinary GNU General Public License, version 2",
    "means the Creative Commons Attribution-Share Alike 3.0 license",
    "All Rights Reserved. Contributor(s):",
    "All rights reserved. Redistribution and use",
]

# Common names for each license.
_LICENSE_ALIASES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Maps each GNU license version to its title and the date in its header.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public", "February 1989"),
    "GPL-2.0": ("General Public", "June 1991"),
    "GPL-3.0": ("General Public", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public", "19 November 2007"),
    "GFDL-1.1": ("Free Documentation", "March 2000"),
    "GFDL-1.2": ("Free Documentation", "November 2002"),
    "GFDL-1.3": ("Free Documentation", "3 November 2008"),
}

# Creative Commons license terms, variants and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _iter_text_templates() -> Iterator[LicenseTemplate]:
    yield from _PASSAGE_TEMPLATES
    yield from (
        LicenseTemplate(None, text, required=text) for text in _IGNORED_PASSAGES
    )
    yield from (
        LicenseTemplate(spdx_id, name, MENTION)
        for spdx_id, names in _LICENSE_ALIASES.items()
        for name in names
    )
    for spdx_id, (title, date) in _GNU_LICENSES.items():
        (family, version), name = spdx_id.split("-"), f"GNU {title} License"
        notice = f"{name} as published by the Free Software Foundation; either version {version}"
        yield LicenseTemplate(spdx_id, f"{name}, Version {version}, {date}", TEXT)
        yield LicenseTemplate(spdx_id, notice, required=notice)
        for mention in (
            f"{name}, version {version}",
            f"{name} v{version}",
            f"the {family}v{version}",
        ):
            yield LicenseTemplate(spdx_id, mention, MENTION)
    for variant, version in product(_CC_VARIANTS, _CC_VERSIONS):
        full_name = "Creative Commons " + "-".join(
            map(_CC_TERMS.get, variant.split("-"))
        )
        legacy_name = full_name.replace("ShareAlike", "Share Alike").replace(
            "NoDerivatives", "NoDerivs"
        )
        for name in dict.fromkeys([f"CC {variant}", full_name, legacy_name]):
            yield LicenseTemplate(
                f"CC-{variant}-{version}", f"{name} {version}", MENTION
            )


def _add_spdx_templates(
    templates: list[LicenseTemplate],
) -> tuple[LicenseTemplate, ...]:
    spdx_ids = dict.fromkeys(
        template.license for template in templates if template.license
    )
    return *templates, *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", TAG)
        for spdx_id in spdx_ids
    )


LICENSE_TEMPLATES = _add_spdx_templates(list(_iter_text_templates()))
