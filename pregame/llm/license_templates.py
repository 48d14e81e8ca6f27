"""Default templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A standard license notice. A passage similar to `text` gets `label` only if it contains all `key_phrases`."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that identify a license family anywhere in a text.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _build_gnu_templates(label: str, name: str, version: str) -> tuple[Template, ...]:
    notice = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    short_notice = f"licensed under the {name}, version {version}"
    return tuple(
        Template(label, text, (name, f"version {version}"))
        for text in (notice, short_notice)
    )


def _build_creative_commons_templates(*terms: str) -> tuple[Template, ...]:
    term_names = {
        "by": "Attribution",
        "nc": "NonCommercial",
        "sa": "ShareAlike",
        "nd": "NoDerivatives",
    }
    code = "-".join(["cc", *terms])
    name = "Creative Commons " + "-".join(term_names[term] for term in terms)
    return (
        Template(f"{code}-4.0", f"licensed under {code} 4.0", (f"{code} 4.0",)),
        Template(
            f"{code}-4.0",
            f"licensed under a {name} 4.0 International License",
            (f"{name} 4.0",),
        ),
    )


_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)

# Grant clauses and common short notices of public licenses, labelled by lowercase SPDX identifier.
_NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    Template("mit", "released under the MIT License", ("mit license",)),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("apache license", "2.0"),
    ),
    Template(
        "apache-2.0",
        "licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    *_build_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    Template("bsd-2-clause", _BSD_TEXT, ("redistribution and use", "are permitted")),
    Template(
        "bsd-3-clause",
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
        ("redistribution and use", "are permitted", "endorse or promote"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
        ("eclipse public license", "2.0"),
    ),
    Template(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0.",
        ("boost software license",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("cc0 1.0",)),
    *_build_creative_commons_templates("by"),
    *_build_creative_commons_templates("by", "sa"),
    *_build_creative_commons_templates("by", "nd"),
    *_build_creative_commons_templates("by", "nc"),
    *_build_creative_commons_templates("by", "nc", "sa"),
    *_build_creative_commons_templates("by", "nc", "nd"),
)
_SPDX_TAGS = {
    notice.label: f"SPDX-License-Identifier: {notice.label}" for notice in _NOTICES
}

TEMPLATES = (
    *_NOTICES,
    *(Template(label, tag, (tag,)) for label, tag in _SPDX_TAGS.items()),
    Template("all-rights-reserved", "All rights reserved.", ("all rights reserved",)),
)
