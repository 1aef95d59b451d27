"""Default templates for license detection."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

# Matches runs of digits, a-z and non-ASCII characters. A-Z must be lowercased first.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice, parsed from text that marks required key phrases in square brackets.

    Attributes:
        label: The license label reported for a match.
        words: The tokens of the notice, lowercased and without punctuation.
        key_phrases: The ``(start, end)`` token offsets of each key phrase, with ``end`` exclusive.
    """

    label: str
    words: tuple[str, ...]
    key_phrases: tuple[tuple[int, int], ...]

    @classmethod
    def parse(cls, label: str, text: str) -> LicenseTemplate:
        words, key_phrases = [], []
        for index, segment in enumerate(re.split(r"\[(.*?)\]", text)):
            tokens = re.findall(LICENSE_WORD_PATTERN, segment.translate(_LOWER_CASE))
            if index % 2 and tokens:
                key_phrases.append((len(words), len(words) + len(tokens)))
            words += tokens
        if not key_phrases:
            raise ValueError(
                f"the template for {label} has no key phrase in square brackets"
            )
        return cls(label, tuple(words), tuple(key_phrases))


# Standalone phrases that match regardless of the surrounding text.
PHRASES = (
    LicenseTemplate.parse("cc-by", "[CC BY]"),
    LicenseTemplate.parse("gpl", "[General Public License]"),
    LicenseTemplate.parse("reserved", "[All rights reserved]"),
)

# Short notices, and the opening words of widely used licenses.
NOTICES = tuple(
    LicenseTemplate.parse(label, text)
    for label, text in (
        ("agpl", "under the terms of the [GNU Affero General Public License]"),
        ("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
        (
            "bsd",
            "[Redistribution and use in source and binary forms], with or without modification,"
            " [are permitted] provided that the following conditions are met",
        ),
        (
            "cc-by",
            "licensed under a [Creative Commons Attribution] 4.0 International License",
        ),
        ("cc-by-nc", "under [CC BY-NC]"),
        (
            "cc-by-nc",
            "licensed under a [Creative Commons Attribution-NonCommercial] License",
        ),
        ("cc-by-nd", "under [CC BY-ND]"),
        ("cc-by-sa", "under [CC BY-SA]"),
        (
            "cc-by-sa",
            "licensed under a [Creative Commons Attribution-ShareAlike] License",
        ),
        ("cc0", "[CC0 1.0] Universal"),
        ("gpl-2.0", "licensed under the [GNU General Public License], [version 2]"),
        ("gpl-3.0", "licensed under the [GNU General Public License], [version 3]"),
        (
            "gpl-2.0",
            "under the terms of the [GNU General Public License] as published by the Free"
            " Software Foundation, either [version 2] of the License",
        ),
        (
            "gpl-3.0",
            "under the terms of the [GNU General Public License] as published by the Free"
            " Software Foundation, either [version 3] of the License",
        ),
        (
            "isc",
            "[Permission to use, copy, modify], and/or distribute this software for any purpose"
            " [with or without fee] is hereby granted",
        ),
        ("lgpl", "under the terms of the [GNU Lesser General Public License]"),
        ("mit", "under the [MIT License]"),
        (
            "mit",
            "[Permission is hereby granted], [free of charge], to any person obtaining a copy of"
            " this software and associated documentation files",
        ),
        ("mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
        (
            "unlicense",
            "This is [free and unencumbered software] released into the [public domain]",
        ),
    )
)

TEMPLATES = PHRASES + NOTICES
