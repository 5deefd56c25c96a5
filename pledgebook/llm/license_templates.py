"""Names, standard notices and sentence templates for each licence family."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's unversioned SPDX identifiers, common names and standard notice text."""

    identifiers: tuple[str, ...]
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()

    def grants(self) -> list[str]:
        """Return this family's licence grant phrases, such as "under the MIT License"."""
        return [
            template.format(name) for name in self.names for template in GRANT_TEMPLATES
        ]

    def statements(self) -> list[str]:
        """Return the tags and notices that are standalone licence declarations."""
        tags = [
            template.format(name)
            for name in self.identifiers
            for template in TAG_TEMPLATES
        ]
        return [*tags, *self.notices]


GRANT_TEMPLATES = ("under the {}", "under the terms of the {}", "governed by the {}")
TAG_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    "licensed under {}",
    "{} licensed",
)

FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT",),
        ("MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC",),
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD",),
        (
            "BSD License",
            "BSD 2-Clause",
            "BSD 3-Clause",
            "BSD-style license",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache",),
        ("Apache License", "Apache Software License", "Apache 2.0"),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
            " agreements",
            "www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "MPL": LicenseFamily(("MPL",), ("Mozilla Public License", "MPL")),
    "EPL": LicenseFamily(("EPL",), ("Eclipse Public License",)),
    "GPL": LicenseFamily(
        ("GPL",), ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3")
    ),
    "LGPL": LicenseFamily(
        ("LGPL",),
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
        ),
    ),
    "AGPL": LicenseFamily(
        ("AGPL",), ("GNU Affero General Public License", "GNU AGPL", "AGPL")
    ),
    "GFDL": LicenseFamily(("GFDL",), ("GNU Free Documentation License", "GFDL")),
    "CC-BY": LicenseFamily(("CC-BY",), ("CC BY", "Creative Commons Attribution")),
    "CC-BY-SA": LicenseFamily(
        ("CC-BY-SA",), ("CC BY-SA", "Creative Commons Attribution-ShareAlike")
    ),
    "CC-BY-ND": LicenseFamily(
        ("CC-BY-ND",), ("CC BY-ND", "Creative Commons Attribution-NoDerivatives")
    ),
    "CC-BY-NC": LicenseFamily(
        ("CC-BY-NC", "CC-BY-NC-SA", "CC-BY-NC-ND"),
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Unlicense"),
        ("CC0", "Unlicense", "Creative Commons Zero"),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    "proprietary": LicenseFamily(
        ("proprietary",),
        ("proprietary license",),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced",
        ),
    ),
}

# Text that surrounds a grant or notice, shared by all families.
SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "The code is",
    "Text is",
    "This file is",
)
VERBS = (
    "licensed",
    "released",
    "distributed",
    "available",
    "published",
    "provided",
    "shared",
)
VERSIONS = (
    "",
    "",
    "version 2",
    "version 3",
    "Version 2.0",
    "3.0",
    "4.0",
    "4.0 International",
)
PREAMBLES = ("", "", "Copyright 2020", "Copyright (c) the authors")

# Negative examples that use a family name or notice wording without declaring a licence.
MENTION_TEMPLATES = (
    "{}",
    "What is the {}?",
    "We compared the {} with others",
    "She studied the history of the {}",
    "This work is not licensed under the {}",
    "It was never released under the {}",
)
HARD_NEGATIVES = (
    "He lost his driving license",
    "The doctor is licensed under state law",
    "The prisoner was released under supervision",
    "All seats are reserved",
    "Human rights are universal",
    "The general public was invited",
    "Permission was granted to build",
    "The software is available free of charge",
    "Under the terms of the treaty",
    "Version 2.0 was released",
    "This work is licensed under a custom license",
    "The report was published under another name",
)
