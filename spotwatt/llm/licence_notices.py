"""Well-known licence notices, used to train the licence classifier and confirm its predictions."""

# Templates for stating a work's licence.
NOTICE_TEMPLATES = (
    "Licensed under the {}",
    "Licensed under {}",
    "This work is licensed under a {}",
    "This project is released under the {}",
    "Distributed under the terms of the {}",
    "The text is available under {}",
    "Use of this source code is governed by the {}",
    "License: {}",
)

# Licence names and aliases for each family.
NAMES = {
    "agpl": (
        "GNU Affero General Public License",
        "GNU Affero General Public License version 3",
        "GNU AGPL",
        "AGPLv3",
    ),
    "apache": (
        "Apache License",
        "Apache License Version 2.0",
        "Apache 2.0 license",
        "Apache Software License",
    ),
    "bsd": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
    ),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY license",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND license",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "epl": ("Eclipse Public License", "Eclipse Public License 2.0", "EPL 1.0"),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License version 3",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "isc": ("ISC License",),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License version 2",
        "GNU LGPL",
        "LGPLv3",
    ),
    "mit": ("MIT License", "MIT-style license", "Expat License"),
    "mpl": ("Mozilla Public License", "Mozilla Public License Version 2.0", "MPL 2.0"),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0 license",
        "Unlicense",
    ),
}

# SPDX identifiers for each family.
IDENTIFIERS = {
    "agpl": ("AGPL-3.0",),
    "apache": ("Apache-2.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": ("CC-BY-4.0",),
    "cc-by-nc": ("CC-BY-NC-4.0",),
    "cc-by-nd": ("CC-BY-ND-4.0",),
    "cc-by-sa": ("CC-BY-SA-4.0",),
    "epl": ("EPL-2.0",),
    "gpl": ("GPL-2.0", "GPL-3.0"),
    "isc": ("ISC",),
    "lgpl": ("LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT",),
    "mpl": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Characteristic clauses from the licence texts and their standard headers.
CLAUSES = {
    "agpl": (
        "You should have received a copy of the GNU Affero General Public License along with this program",
    ),
    "apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "gpl": (
        "You should have received a copy of the GNU General Public License along with this program",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "lgpl": (
        "You should have received a copy of the GNU Lesser General Public License along with this library",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ),
}

# Synthetic sentences that share vocabulary with licence notices but don't grant or reserve any rights.
HARD_NEGATIVES = (
    "She studied at MIT and then taught there",
    "The Apache web server was upgraded to version 2.0",
    "His driving license was suspended under the new rules",
    "The museum is open to the general public",
    "The library is open to the general public free of charge",
    "All seats are reserved and all tickets are sold",
    "Human rights belong to all people",
    "The gnu is a large antelope",
    "A creative debate in the House of Commons",
    "Mozilla released a new version of its browser to the public",
    "The eclipse drew a large public",
    "Permission to land was granted",
    "The prisoner was released under the terms of the amnesty",
    "The source code of this project is available as a copy of the file",
    "You should have received a copy of the letter",
    "The domain of this public function is the set of binary forms",
)

NOTICES = {
    family: (
        *(
            template.format(name)
            for name in NAMES.get(family, ())
            for template in NOTICE_TEMPLATES
        ),
        *(
            f"SPDX-License-Identifier: {identifier}"
            for identifier in IDENTIFIERS.get(family, ())
        ),
        *CLAUSES.get(family, ()),
    )
    for family in sorted({*NAMES, *CLAUSES})
}
