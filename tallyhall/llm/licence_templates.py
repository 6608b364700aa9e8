"""Default notice templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice's canonical ``text`` and the ``key_phrases`` required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    is_base: bool = False


def exact_template(label: str, phrase: str) -> Template:
    """Create a base template, which must match word for word and has every occurrence reported."""
    return Template(label, phrase, (phrase,), is_base=True)


def fuzzy_template(label: str, text: str, *key_phrases: str) -> Template:
    """Create a template whose wording may vary outside its key phrases."""
    return Template(label, text, key_phrases)


# Conventional short references to common licences, and the opening words of their standard notices.
TEMPLATES = (
    exact_template("mit", "under the mit license"),
    exact_template("apache-2", "apache license version 2"),
    exact_template("cc-by-nc", "cc by nc"),
    fuzzy_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "hereby granted free of charge",
    ),
    fuzzy_template(
        "mit", "SPDX-License-Identifier: MIT", "spdx license identifier mit"
    ),
    fuzzy_template(
        "apache-2",
        "SPDX-License-Identifier: Apache-2.0",
        "spdx license identifier apache 2",
    ),
    fuzzy_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "source and binary forms",
        "are permitted",
    ),
    fuzzy_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "distribute this software",
        "with or without fee",
    ),
    fuzzy_template(
        "gpl-2",
        "licensed under the GNU General Public License, version 2",
        "gnu general public license version 2",
    ),
    fuzzy_template(
        "gpl-3",
        "licensed under the GNU General Public License, version 3",
        "gnu general public license version 3",
    ),
    *(
        fuzzy_template(
            f"gpl-{version}",
            f"GNU General Public License as published by the Free Software Foundation, either version {version}",
            "gnu general public license",
            f"version {version}",
        )
        for version in (2, 3)
    ),
    fuzzy_template(
        "lgpl",
        "under the GNU Lesser General Public License",
        "lesser general public license",
    ),
    fuzzy_template(
        "agpl",
        "under the GNU Affero General Public License",
        "affero general public license",
    ),
    fuzzy_template(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla public license",
        "2 0",
    ),
    fuzzy_template(
        "cc-by",
        "Creative Commons Attribution 4.0 International",
        "creative commons attribution 4",
    ),
    fuzzy_template(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        "commons attribution sharealike",
    ),
    fuzzy_template("cc-by-sa", "CC BY-SA", "cc by sa"),
    fuzzy_template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        "commons attribution noncommercial",
    ),
    fuzzy_template("cc0", "CC0 1.0 Universal", "cc0 1 0"),
    fuzzy_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered software",
        "public domain",
    ),
    fuzzy_template("all-rights-reserved", "All rights reserved", "all rights reserved"),
)
