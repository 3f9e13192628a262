"""Templates of common licence notices, used to train the licence classifier and verify its predictions."""

# Licence names as they appear in notices, by family.
LICENCE_NAMES = {
    "MIT": ("the MIT License", "the MIT Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache Software License",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "the new BSD License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "the GPLv3",
        "the GPLv2",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "the GNU Lesser General Public License",
        "the LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU Affero General Public License",
        "the AGPL",
    ),
    "MPL": ("the Mozilla Public License, version 2.0", "the MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "the CC0 Public Domain Dedication",
        "the Unlicense",
    ),
}

# SPDX licence identifiers, by family.
SPDX_IDS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "GPL": ("GPL-2.0", "GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0", "AGPL-3.0-or-later"),
    "MPL": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Common notice sentences, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
)
SPDX_TEMPLATE = "SPDX-License-Identifier: {}"

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public"
    " License as published by the Free Software Foundation"
)

# Clauses from each family's standard notice that grant or reserve rights.
CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    "GPL": (_GNU_GRANT.format("General"),),
    "LGPL": (_GNU_GRANT.format("Lesser General"),),
    "AGPL": (_GNU_GRANT.format("Affero General"),),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Name templates for licences outside the known families. The placeholder is filled with a random word.
OTHER_LICENCE_NAMES = (
    "the {} License",
    "the {} Public License, version 2.0",
    "the {} Software License 1.0",
    "a {} license",
)

# Synthetic sentences that share vocabulary with licence notices but are not notices.
HARD_NEGATIVES = (
    "She studied at MIT and later worked for the general public.",
    "He lost his driving license under the seat.",
    "The Apache server was upgraded to version 2.0.",
    "The gnu is an antelope, and Mozilla makes a browser.",
    "The album was released under a new name.",
    "All seats are reserved, and human rights apply to all.",
    "The House of Commons debated the terms of this work in public.",
    "Send a cc by mail; the source code of version 4.0 is available.",
    "The licensed premises are governed by the council.",
    "BSD systems and GNU tools share a domain.",
)


def notices() -> dict[str, list[str]]:
    """Return all notice templates, keyed by licence family."""
    return {
        family: [
            *(
                template.format(name)
                for name in LICENCE_NAMES.get(family, ())
                for template in NOTICE_TEMPLATES
            ),
            *map(SPDX_TEMPLATE.format, SPDX_IDS.get(family, ())),
            *CLAUSES.get(family, ()),
        ]
        for family in LICENCE_NAMES | CLAUSES
    }
