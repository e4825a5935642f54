"""Licence notice templates. Matching ignores case and punctuation."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and the key phrases that a match must contain verbatim.

    A template without key phrases is just a licence name and must match in full.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names that identify a licence family anywhere in a text.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# GNU licences as (label, name, version).
_GNU_LICENCES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licences as (abbreviation, name), followed by their versions.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Standard licence notices, mostly labelled with their SPDX identifiers.
NOTICE_TEMPLATES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("Permission is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
        ("endorse or promote", "prior written permission"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    Template(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    Template(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
        ("GNU Free Documentation License",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0", ("CC0 1.0",)),
    Template("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
    *(
        Template(label, text, (name, f"version {version}"))
        for label, name, version in _GNU_LICENCES
        for text in (
            f"under the {name}, version {version}",
            f"you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License",
        )
    ),
    *(
        Template(f"cc-{abbreviation.lower()}-{version}", f"under {title}", (title,))
        for abbreviation, name in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
        for title in (
            f"CC {abbreviation} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES

# Stop words, treated as common even if few templates contain them.
FUNCTION_WORDS = """
    a all and any are as be by can for from in into is it its may nor of or that the this to under
    with you
""".split()
