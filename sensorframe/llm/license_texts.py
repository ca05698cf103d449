"""License notice templates and the labeled training paragraphs generated from them."""

import random
import re
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """A license family's usage terms, the names used in its notices, and clauses from its standard texts."""

    terms: str
    names: list[str]
    clauses: list[str]


# Ordered from least to most restrictive.
TERMS = [
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
]

# Many open licenses also start with this notice, so it implies proprietary only if the text grants no license.
RIGHTS_RESERVED_NOTICE = "All rights reserved."

FAMILIES = {
    "public_domain": LicenseFamily(
        "public_domain",
        ["CC0 1.0", "CC0", "Creative Commons Zero", "Unlicense"],
        [
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "Dedicated to the public domain.",
        ],
    ),
    "mit": LicenseFamily(
        "permissive",
        ["MIT License", "Expat License", "SPDX-License-Identifier: MIT"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ],
    ),
    "bsd": LicenseFamily(
        "permissive",
        ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ],
    ),
    "apache": LicenseFamily(
        "permissive",
        [
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ],
        [
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        ],
    ),
    "cc_by": LicenseFamily(
        "permissive",
        [
            "CC BY 4.0",
            "CC BY 3.0",
            "Creative Commons Attribution 4.0",
            "Creative Commons Attribution License",
        ],
        [],
    ),
    "mpl": LicenseFamily(
        "copyleft",
        ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
        [
            "If a copy of the MPL was not distributed with this file, You can obtain one."
        ],
    ),
    "lgpl": LicenseFamily(
        "copyleft",
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
            "LGPL-2.1",
            "LGPLv3",
        ],
        [
            "This library is free software; you can redistribute it under the GNU Lesser General Public License."
        ],
    ),
    "gpl": LicenseFamily(
        "copyleft",
        [
            "GNU General Public License",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ],
        [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation.",
        ],
    ),
    "agpl": LicenseFamily(
        "copyleft",
        ["GNU Affero General Public License", "AGPL", "AGPL-3.0", "AGPLv3"],
        [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation.",
        ],
    ),
    "cc_by_sa": LicenseFamily(
        "copyleft",
        ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
        [],
    ),
    "cc_by_nd": LicenseFamily(
        "no_derivatives",
        ["CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives"],
        [],
    ),
    "cc_by_nc": LicenseFamily(
        "non_commercial",
        [
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ],
        [],
    ),
    "proprietary": LicenseFamily(
        "proprietary",
        [],
        [
            RIGHTS_RESERVED_NOTICE,
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ],
    ),
}

# Format strings that embed a license name in a grant statement, or a clause in surrounding text.
_NAME_TEMPLATES = [
    "{}",
    "License: {}",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Text is available under the {}; additional terms may apply.",
    "This software is distributed under the terms of the {}. See the LICENSE file for details.",
    "Copyright (c) 2020 the authors. Use of this source code is governed by the {}.",
]
_CLAUSE_TEMPLATES = [
    "{}",
    "Copyright (c) 2020 the authors. {}",
    "{} See the LICENSE file for details.",
    "Notice: {}",
]

# Negative examples: licenses outside the listed families, and synthetic prose that shares vocabulary with notices.
_OTHER_NAMES = [
    "Eclipse Public License",
    "European Union Public License, version 1.2",
    "Artistic License 2.0",
    "Open Font License",
    "Boost Software License 1.0",
    "Open Government License 3.0",
    "same license",
    "vendor's agreement",
]
_PROSE = [
    "You need a driving license and a copy of your passport to hire a car.",
    "The state granted the restaurant a license to sell wine to the general public.",
    "She studied software design at MIT and published her work in 2020.",
    "Er kam mit dem Zug und fuhr mit dem Bus weiter.",
    "The Apache server reads its configuration file from the source folder.",
    "Apache Spark version 3 was released with new documentation.",
    "Mozilla released version 2.0 of the program to the public.",
    "The gnu is a large antelope, and herds of it run free in the reserve.",
    "All seats are reserved, and the rights of passengers are protected by law.",
    "Human rights apply to any person, without restriction of any kind.",
    "The House of Commons debated funding for creative writing and the public library.",
    "Register the domain before the site is public.",
    "Please cc the publisher by 4 and attach the following files.",
    "The engine has 300 cc and a 2.0 version is available.",
    "Attribution of the painting to a lesser artist is a matter of general agreement.",
    "Smoking is strictly prohibited, and written permission is required for any use of the hall.",
    "The foundation is dedicated to open government and offers its forms free of charge.",
    "The terms and conditions of the offer may be modified without prior notice.",
    "A clause of the confidential agreement covers binary options on a zero basis.",
    "Copyright law differs between countries. See the authors for details.",
    "BSD and other systems keep the code in a different style.",
    "The expat found work in a medium-sized European company.",
]


def templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for every license name and clause used to confirm predictions."""
    return [
        (name, text)
        for name, family in FAMILIES.items()
        for text in (*family.names, *family.clauses)
    ]


def _hard_negatives() -> list[str]:
    """Return unigrams and bigrams of license names that are not names themselves, e.g. "MIT" or "general public"."""
    names = [
        re.findall(r"\w+", name)
        for family in FAMILIES.values()
        for name in family.names
    ]
    ngrams = [
        words[start : start + size]
        for words in names
        for size in (1, 2)
        for start in range(len(words))
    ]
    return sorted(
        {
            " ".join(ngram)
            for ngram in ngrams
            if ngram not in names and ngram[:1] not in names
        }
    )


def _unique_fragments(family: str, window_size: int = 10) -> list[str]:
    """Return fragments of long clauses that are unique to this family, to simulate excerpts and paraphrases."""
    clauses = [clause.split() for clause in FAMILIES[family].clauses]
    fragments = [
        " ".join(words[i : i + window_size])
        for words in clauses
        for i in range(0, len(words) - window_size, 3)
    ]
    other_families_text = " ".join(text for name, text in templates() if name != family)
    return [fragment for fragment in fragments if fragment not in other_families_text]


def labelled_paragraphs(n_variants: int = 5) -> list[tuple[str, str]]:
    """Generate (family, paragraph) examples from the templates, augmented with word dropout and unrelated prose."""
    rng = random.Random(0)
    examples = [
        (UNKNOWN, template, name)
        for name in _OTHER_NAMES
        for template in _NAME_TEMPLATES
    ]
    examples += [
        (UNKNOWN, template, sentence)
        for sentence in ("", *_PROSE)
        for template in _CLAUSE_TEMPLATES
    ]
    examples += [(UNKNOWN, "{}", ngram) for ngram in _hard_negatives()]
    for name, family in FAMILIES.items():
        examples += [
            (name, template, text)
            for text in family.names
            for template in _NAME_TEMPLATES
        ]
        examples += [
            (name, template, text)
            for text in family.clauses
            for template in _CLAUSE_TEMPLATES
        ]
        examples += [(name, "{}", text) for text in _unique_fragments(name)]

    def augment(template: str, text: str) -> str:
        noisy_template = " ".join(
            word for word in template.split() if "{}" in word or rng.random() > 0.2
        )
        sentences = [
            noisy_template.format(text),
            *rng.sample(_PROSE, rng.randint(0, 2)),
        ]
        return " ".join(rng.sample(sentences, len(sentences)))

    originals = {(family, template.format(text)) for family, template, text in examples}
    return sorted(
        originals
        | {
            (family, augment(template, text))
            for family, template, text in examples
            for _ in range(n_variants - 1)
        }
    )
